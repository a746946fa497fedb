"""Product category from product names: multinomial Naive Bayes on name tokens.

Training is counting: tokens per (category, fold) with one aggregation.  The
model that scores a product of fold f is "all counts minus fold f's", so every
labelled product is predicted by a model that never saw its label (k-fold
cross-fitting) at the cost of one extra column, not k trainings.  Products
without a valid category are scored by the full model.

Scoring joins each product's tokens to the token-category counts, so a
product meets only the categories that share a token with it.  Categories
sharing no token all score their prior plus a per-token floor; the best of
those depends only on (fold, number of tokens) and is found once per such
pair.  The arg-max over both candidate sets is the exact arg-max over all
categories, without pairing every product with every category.

Names are normalised before tokenising (Unicode NFKC, case folding,
separators), so differences of case, blanks or letter composition alone do not
change a prediction.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from shelfwise.session import checkpoint_dir

FOLDS = 5
SMOOTHING = 1.0


@pandas_udf(T.StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """NFKC-normalised, case-folded text (a vectorised helper over Arrow batches)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).casefold())


def name_tokens(name: Column) -> Column:
    """Features of a name, as an array that may repeat words.

    The words (runs of letters; sizes and numbers are dropped as noise), the
    head word marked as such, and the first two words as a phrase: product
    names lead with what the product is.
    """
    words = F.filter(F.split(F.trim(F.regexp_replace(normalize_name(name), r"[^\p{L}]+", " ")), " "),
                     lambda w: F.length(w) > 0)
    none = F.array().cast("array<string>")
    return F.coalesce(F.concat(
        words,
        F.when(F.size(words) > 0, F.array(F.concat(F.lit("^"), words[0]))).otherwise(none),
        F.when(F.size(words) > 1, F.array(F.concat(F.lit("^"), words[0], F.lit(" "), words[1]))).otherwise(none)), none)


def predict_categories(products: DataFrame, categories: DataFrame,
                       folds: int = FOLDS, alpha: float = SMOOTHING) -> DataFrame:
    """id, predicted_category_id, labelled (whether the product had a valid category).

    A product carries its label, fold and number of tokens along, so that products are joined with
    the counts of tokens and categories only, never with each other by id.
    """
    checkpoint_dir(products.sparkSession)
    valid = categories.select(F.col("id").alias("label")).distinct()
    fold = F.pmod(F.xxhash64("id"), F.lit(folds)).cast("int")
    items = (products.select("id", F.col("category_id").alias("_category"), name_tokens(F.col("name")).alias("tokens"))
             .join(valid, F.col("_category") == F.col("label"), "left")
             .select("id", "label", F.when(F.col("label").isNotNull(), fold).otherwise(F.lit(-1)).alias("model"),
                     F.size("tokens").alias("n_tok"), "tokens").checkpoint())
    tokens = items.select("id", "label", "model", "n_tok", F.explode("tokens").alias("token"))

    vocab = tokens.select("token").distinct().count()
    by_fold = (tokens.where(F.col("label").isNotNull()).groupBy("token", "label", F.col("model").alias("fold"))
               .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    models = F.explode(F.sequence(F.lit(-1), F.lit(folds - 1))).alias("model")
    # Per (model, category): documents and words outside the model's held-out fold.
    cat_stats = (items.where(F.col("label").isNotNull()).groupBy("label", F.col("model").alias("fold"))
                 .agg(F.count(F.lit(1)).alias("docs"), F.sum("n_tok").alias("words"))
                 .select("*", models).where(F.col("fold") != F.col("model"))
                 .groupBy("model", "label").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")))
    total_docs = cat_stats.groupBy("model").agg(F.sum("docs").alias("all_docs"))
    cat_stats = (cat_stats.join(total_docs, "model")
                 .select("model", F.col("label").alias("category"), F.log(F.col("docs") / F.col("all_docs")).alias("log_prior"),
                         F.log(F.lit(alpha) / (F.col("words") + F.lit(alpha * vocab))).alias("log_floor"))
                 .checkpoint())
    floor = F.col("log_prior") + F.col("n_tok") * F.col("log_floor")

    # Shared-token candidates: a product meets only categories that share a token.
    counts = (by_fold.select("token", F.col("label").alias("category"), "fold", "n", models)
              .where(F.col("fold") != F.col("model"))
              .groupBy("model", "token", "category").agg(F.sum("n").alias("n")))
    product = ["id", "label", "model", "n_tok"]
    shared = (tokens.join(counts, ["model", "token"]).groupBy(*product, "category")
              .agg(F.sum(F.log((F.col("n") + F.lit(alpha)) / F.lit(alpha))).alias("bonus"))
              .join(cat_stats, ["model", "category"])
              .select("id", "label", "category", (floor + F.col("bonus")).alias("score")))
    # All other categories score by prior and floor alone: the best one per (model, n_tok) stands for them.
    order = F.struct("score", -F.col("category"))
    best_floor = (items.select("model", "n_tok").distinct().join(cat_stats, "model")
                  .select("model", "n_tok", "category", floor.alias("score"))
                  .groupBy("model", "n_tok").agg(F.max_by("category", order).alias("category"), F.max("score").alias("score")))
    floor_only = items.join(best_floor, ["model", "n_tok"], "left").select("id", "label", "category", "score")
    return (shared.unionByName(floor_only).groupBy("id", "label").agg(F.max_by("category", order).alias("predicted"))
            .select("id", F.col("predicted").cast("bigint").alias("predicted_category_id"),
                    F.col("label").isNotNull().alias("labelled"), "label"))
