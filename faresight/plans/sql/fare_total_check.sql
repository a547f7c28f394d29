SELECT year, month, count(*) AS trips,
       count(*) FILTER (WHERE off) AS off,
       coalesce(sum(diff) FILTER (WHERE off), 0) AS off_amount
FROM (
  SELECT year, month,
         TotalAmount - (coalesce(FareAmount, 0) + coalesce(ExtraAmount, 0) + coalesce(MTATax, 0) + coalesce(TipAmount, 0)
                        + coalesce(TollAmount, 0) + coalesce(ImprovementSurcharge, 0)) AS diff,
         TotalAmount IS NOT NULL AND abs(TotalAmount - (coalesce(FareAmount, 0) + coalesce(ExtraAmount, 0) + coalesce(MTATax, 0)
                        + coalesce(TipAmount, 0) + coalesce(TollAmount, 0) + coalesce(ImprovementSurcharge, 0))) > 0.005 AS off
  FROM canonical_trips
) GROUP BY year, month
