import random
from itertools import accumulate

from pyspark.sql import functions as F

from matchform.operators.ranges import in_ranges, running_totals
from matchform.session import setting


def test_totals_and_numbers_run_across_ranges(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), i if i % 3 else 7000 + i, rng.randrange(5)) for i in range(3000)]
    order = [F.col("at").desc()]
    df = spark.createDataFrame(rows, "side string, at long, n long").repartition(16)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        with_groups = in_ranges(df, [F.col("side"), *order])
    assert with_groups.select("__range").distinct().count() > 4
    found = running_totals(with_groups, order, {"total": "n", "place": F.lit(1)}, within=["side"]).collect()
    for side in "ab":
        mine = sorted((r for r in found if r.side == side), key=lambda r: -r.at)
        expected = sorted((r for r in rows if r[0] == side), key=lambda r: -r[1])
        assert [r.at for r in mine] == [r[1] for r in expected]
        assert [r.total for r in mine] == list(accumulate(r[2] for r in expected))
        assert [r.place for r in mine] == list(range(1, len(mine) + 1))


def test_numbers_of_tied_rows_and_of_an_empty_table(spark):
    df = spark.range(50).select(F.lit(1).alias("at"))
    place = lambda rows: running_totals(in_ranges(rows, [F.col("at")]), [F.col("at")], {"place": F.lit(1)})
    assert sorted(r.place for r in place(df).collect()) == list(range(1, 51))
    assert place(df.limit(0)).count() == 0
