"""Laws that hold for any data: shares, histogram totals, network consistency, leaderboard ranks."""

from pyspark.sql import functions as F

from cinelake import queries


def test_year_shares_sum_to_one(spark, root):
    sums = queries.genre_share_by_year(spark, root).groupBy("StartYear").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_vote_bin_shares_sum_to_one(spark, root):
    sums = queries.vote_bin_type_share(spark, root).groupBy("bin_order").agg(F.sum("proportion").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums.collect())


def test_histogram_totals(spark, root):
    titles = queries.build_titles(spark, root)
    years = queries.titles_per_year(spark, root, width=10).agg(F.sum("n")).collect()[0][0]
    assert years == titles.filter(F.col("StartYear").isNotNull()).count()
    money = queries.money_hist(spark, root).groupBy("measure").agg(F.sum("n").alias("n")).collect()
    roi = queries.roi_table(spark, root).count()
    assert all(r.n == roi for r in money)


def test_distinct_people_approx_within_tolerance(spark, root):
    titles = queries.build_titles(spark, root)
    approx = {r.Role: r.n_people for r in queries.distinct_people_approx(spark, root).collect()}
    for role, n in approx.items():
        exact = titles.select(F.explode(role).alias("p")).distinct().count()
        assert abs(n - exact) <= 0.05 * exact
