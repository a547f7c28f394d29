"""Clean-up candidates and repeated rows on small made-up tables."""

from faresight.plans.raw_checks import duplicate_groups
from faresight.plans.table_log import vacuum_candidates

ROOT = "file:/data/warehouse/trips/"


def test_a_file_removed_twice_counts_from_its_first_removal(spark):
    log = spark.sql("""
        SELECT path AS file_path, action, version, 2010 AS year, 1 AS month, 10L AS size_bytes, 1L AS record_count,
               CAST(time AS TIMESTAMP_NTZ) AS committed_at
        FROM VALUES ('twice', 'add', 1, '2018-01-01'), ('twice', 'remove', 2, '2018-02-01'), ('twice', 'remove', 3, '2018-05-24'),
                    ('late', 'add', 1, '2018-01-01'), ('late', 'remove', 3, '2018-05-24'),
                    ('live', 'add', 1, '2018-01-01') AS t(path, action, version, time)""")
    objects = spark.sql(f"""
        SELECT concat('{ROOT}', path) AS object_path, 10L AS size_bytes, TIMESTAMP_NTZ'2018-01-01' AS modified_at
        FROM VALUES ('twice'), ('late'), ('live'), ('stray'), ('_log/stray') AS t(path)""")
    found = {(r.object_path.removeprefix(ROOT), r.reason) for r in vacuum_candidates(log, objects).collect()}
    assert found == {("twice", "removed"), ("stray", "untracked")}


def test_rows_with_equal_hashes_are_not_taken_for_copies(spark):
    # A NULL does not change a row's hash, so the first two rows share one.
    rows = [(2010, 1, None, "x"), (2010, 1, "x", None), (2010, 2, None, "y"), (2010, 2, None, "y"), (2010, 2, None, "y")]
    found = duplicate_groups(spark.createDataFrame(rows, "year int, month int, a string, b string"), "A").collect()
    assert [tuple(r) for r in found] == [("A", 2010, 2, 1, 2)]
