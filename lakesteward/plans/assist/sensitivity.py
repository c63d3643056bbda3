"""Train a classifier on tagged columns to predict which other columns are confidential."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count_if,
    create_map,
    explode,
    get,
    lit,
    struct,
    transform,
    when,
)

from lakesteward.functions.text import words
from lakesteward.operators.scoring import logistic_scores
from lakesteward.plans.catalog import assets
from lakesteward.plans.catalog.assets import COLUMN_KEY, SENSITIVITY
from lakesteward.plans.catalog.tagging import GOVERNED_TAGS
from lakesteward.sources.scratch import materialize

FEATURE_COLUMNS = ("column_name", "data_type", "comment")
NUM_HASH_FEATURES = 2**15
REGULARIZATION = 0.01


def score_confidentiality(
    tables: DataFrame, tags: DataFrame, held_out_schema: str
) -> DataFrame:
    """Return every catalog column with its ``label``, if any, and its confidentiality ``score``.

    Columns in schemas named ``held_out_schema`` are scored but excluded from training, so their
    labels can be used to evaluate the model.
    """
    is_valid_sensitivity_tag = (col("tag_name") == SENSITIVITY) & col("tag_value").isin(
        *GOVERNED_TAGS[SENSITIVITY]
    )
    labels = (
        assets.column_tags(tags)
        .filter(is_valid_sensitivity_tag)
        .select(*COLUMN_KEY, assets.is_confidential().alias("label"))
    )
    columns = (
        assets.explode_columns(tables)
        .join(labels, COLUMN_KEY, "left")
        .withColumn("held_out", col("table_schema") == held_out_schema)
    )
    # The same column appears in many tables, so deduplicate on the feature columns, use the label
    # counts as training weights and score each distinct combination once.
    train_label = when(~col("held_out"), col("label"))
    label_counts = columns.groupBy(*FEATURE_COLUMNS).agg(
        create_map(
            lit(True), count_if(train_label), lit(False), count_if(~train_label)
        ).alias("seen")
    )
    featurized = materialize(_add_features(label_counts))
    examples = featurized.select("features", explode("seen").alias("label", "weight"))
    scored = logistic_scores(
        examples.filter(col("weight") > 0), featurized, REGULARIZATION
    )
    # Join on a struct because, unlike plain columns, its fields are compared null-safely.
    join_key = struct(*FEATURE_COLUMNS).alias("description")
    return (
        columns.select(*COLUMN_KEY, "label", "held_out", join_key)
        .join(scored.select(join_key, "score"), "description")
        .drop("description")
    )


def _add_features(columns: DataFrame) -> DataFrame:
    """Hash column name unigrams and bigrams, data type and comment tokens into a feature vector."""

    def add_prefix(prefix: str, terms: Column) -> Column:
        return transform(terms, lambda term: concat_ws(":", lit(prefix), term))

    name_tokens = col("name_words")
    # Bigrams distinguish "phone number" from "phone model". The last token is emitted on its own,
    # which marks the end of the name.
    bigrams = transform(
        name_tokens,
        lambda token, index: concat_ws(" ", token, get(name_tokens, index + 1)),
    )
    terms = concat(
        add_prefix("word", name_tokens),
        add_prefix("pair", bigrams),
        add_prefix("type", array("data_type")),
        add_prefix("comment", words(col("comment"))),
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    tokenized = columns.withColumn("name_words", words(col("column_name")))
    return hashing_tf.transform(tokenized.withColumn("terms", terms)).drop(
        "name_words", "terms"
    )
