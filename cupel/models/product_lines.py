"""Impute product lines using logistic regression on names, categories and costs.

The terms are correlated: a name usually repeats its subcategory, which implies the category. A
model that assumed independence would overcount that evidence at the expense of informative words.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    greatest,
    lit,
    log2,
    lower,
    regexp_extract_all,
)

from cupel.conventions import NOT_AVAILABLE
from cupel.sources.scratch import checkpoint, new_folder


def impute_product_lines(
    products: DataFrame, hold_out_every: int = 5, features: int = 1 << 14
) -> DataFrame:
    """Predict a product line for each row of the product dimension.

    Products with a known line and an id divisible by ``hold_out_every`` are marked ``held_out``
    and excluded from training, so their predictions can be used to evaluate the model. Terms are
    hashed into ``features`` buckets, so none is dropped and no vocabulary is collected.
    """
    line = col("product_line")
    has_line = line != NOT_AVAILABLE
    held_out = has_line & (col("product_id") % hold_out_every).eqNullSafe(0)
    product_terms = checkpoint(
        products.select(
            "product_number",
            line,
            held_out.alias("held_out"),
            _extract_terms().alias("terms"),
        )
    )
    training = product_terms.filter(has_line & ~col("held_out"))
    classes = sorted(
        row.product_line for row in training.select(line).distinct().collect()
    )
    if len(classes) < 2:
        fallback = classes[0] if classes else NOT_AVAILABLE
        return product_terms.drop("terms").withColumn("predicted_line", lit(fallback))

    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=features, binary=True
    )
    labelled = training.withColumn("label", array_position(lit(classes), line) - 1)
    # Without standardisation, regularisation keeps the weights of rare words, such as brands, low.
    estimator = LogisticRegression(
        regParam=0.003, standardization=False, maxIter=25, tol=1e-3
    )
    model = estimator.fit(hasher.transform(labelled))
    if len(classes) == 2:
        # A binary model's training summary references the SparkSession, which cannot be serialised
        # to executors. Saving and reloading the model drops the summary.
        model_path = new_folder(products.sparkSession, "model")
        model.save(model_path)
        model = LogisticRegressionModel.load(model_path)
    predicted = lit(classes)[col("prediction").cast("int")].alias("predicted_line")
    scored = model.transform(hasher.transform(product_terms))
    return scored.select("product_number", line, "held_out", predicted)


def _extract_terms() -> Column:
    """Return the product name's words plus terms for its category, subcategory and cost band."""
    name = lower(coalesce("product_name", lit("")))
    words = regexp_extract_all(name, lit(r"\p{L}+"), 0)
    cost_band = floor(log2(greatest("cost", lit(1))))
    attributes = {
        "category": lower("category"),
        "subcategory": lower("subcategory"),
        "cost": cost_band,
    }
    return concat(
        words, array(*(concat_ws(":", lit(k), v) for k, v in attributes.items()))
    )
