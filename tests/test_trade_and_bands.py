import pytest

from tablekit.plans import comments, credit, events, posts, trade
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(trade.nation_trade_flow, trade.NATION_TRADE_FLOW_SQL),
                                      (trade.nation_demand_supply, trade.NATION_DEMAND_SUPPLY_SQL),
                                      (trade.customer_purchase_features, trade.CUSTOMER_PURCHASE_FEATURES_SQL),
                                      (events.user_activity_features, events.USER_ACTIVITY_FEATURES_SQL),
                                      (posts.post_country_activity, posts.POST_COUNTRY_ACTIVITY_SQL),
                                      (credit.applicant_band_rates, credit.APPLICANT_BAND_RATES_SQL)])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(job(spark, root), root, sql)


def test_top_authors_add_up(spark, sf):
    got = posts.post_top_authors_monthly(spark, sf).toPandas()
    rows = posts._current(spark, sf).select("user_name", "text").toPandas()
    counts = rows.user_name.value_counts()
    assert set(got.user_name) == set(counts[counts >= counts.iloc[9]].index)
    by_author = got.groupby("user_name").agg({"posts": "sum", "words": "sum", "author_posts": "max"})
    assert (by_author.posts == by_author.author_posts).all()
    words = rows.text.str.split().str.len().groupby(rows.user_name).sum()
    assert (by_author.words == words[by_author.index]).all()


def test_topic_terms_follow_the_topics(spark, data_dir):
    got = comments.comment_topic_terms(spark, f"{data_dir}/sf0.001").toPandas()
    assert got.share.sum() == pytest.approx(1.0)
    for terms, counts in zip(got.top_terms, got.top_counts):
        assert len(terms) == len(counts) <= 10
        assert list(zip(-counts, terms)) == sorted(zip(-counts, terms))
