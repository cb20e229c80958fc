"""Leave-one-out attribution of a ticker-day's predicted move to its headlines."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    sort_array,
    struct,
)

from headline_signals.functions.labels import class_column_names
from headline_signals.functions.logits import select_by_index
from headline_signals.models.scoring import score
from headline_signals.operators.news import NEWS_KEY, TICKER_DAY_KEY
from headline_signals.operators.ticker_days import count_articles, select_leading_news
from headline_signals.sources.scratch import materialize


def compute_headline_influence(
    model: PipelineModel, news_df: DataFrame, max_len: int, min_articles: int
) -> DataFrame:
    """Compare predictions with and without each headline, for ticker-days with at least ``min_articles`` articles.

    With one headline removed, the model reads at most the first ``max_len + 1`` headlines. Only those need ablating,
    which bounds the work per day regardless of article count. Removing a later headline has no effect.
    """
    eligible_days_df = count_articles(news_df).filter(col("n_articles") >= min_articles)
    sorted_headlines = sort_array(collect_list(struct("seq", "title"))).alias("leading")
    days_df = (
        select_leading_news(news_df, max_len + 1)
        .groupBy(*TICKER_DAY_KEY)
        .agg(sorted_headlines)
        .join(eligible_days_df, TICKER_DAY_KEY, "left_semi")
    )
    days_df = materialize(
        score(
            model, days_df.withColumn("titles", concat_ws(" ", "leading.title"))
        ).drop("titles")
    )

    other_headlines = F.filter(
        "leading", lambda headline: headline["seq"] != col("seq")
    )
    ablations_df = days_df.select(
        col("prediction").alias("called"),
        "leading",
        explode("leading.seq").alias("seq"),
    )
    ablation_scores_df = score(
        model,
        ablations_df.select(
            "seq", "called", concat_ws(" ", other_headlines["title"]).alias("titles")
        ),
    ).select(
        "seq",
        col("predicted_class").alias("class_without"),
        select_by_index(
            [col(name) for name in class_column_names("p")], col("called")
        ).alias("confidence_without"),
    )
    confidence_without = coalesce("confidence_without", "confidence")
    baseline_df = days_df.select(*TICKER_DAY_KEY, "predicted_class", "confidence")
    joined_df = news_df.join(ablation_scores_df, "seq", "left").join(
        baseline_df, TICKER_DAY_KEY
    )
    return joined_df.select(
        "seq",
        *NEWS_KEY,
        "predicted_class",
        "confidence",
        coalesce("class_without", "predicted_class").alias("class_without"),
        confidence_without.alias("confidence_without"),
        (col("confidence") - confidence_without).alias("influence"),
    )
