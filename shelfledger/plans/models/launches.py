"""Models of product sales based on attributes known before launch."""

from datetime import date, timedelta

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    log,
    log1p,
    pmod,
    try_divide,
    var_pop,
    when,
)

from shelfledger.functions.columns import all_not_null, null_to_zero, sum_where
from shelfledger.functions.dates import date_literal
from shelfledger.functions.numbers import parse_unsigned_decimal, parse_integer
from shelfledger.plans.fiscal_calendar import REPORT_DAY
from shelfledger.plans.models.fitting import clip, predict_units, with_features
from shelfledger.plans.movements import PRODUCT_KEYS, get_sales
from shelfledger.plans.products import build_product_master
from shelfledger.plans.sales.life_cycle import sales_by_age
from shelfledger.sources.scratch import checkpoint
from shelfledger.sources.tables import read_table

_SCORE_COLUMNS = ["dingscore", "yunyingscore"]
_CATEGORICAL_COLUMNS = [
    "biglei",
    "midlei",
    "smalllei",
    "gendar",
    "goodsseason",
    "boduan",
    "serialid",
    "bantype",
]
_NUM_HASH_FEATURES = 256
_MIN_PRODUCTS = 5
# The largest prime below 10^18, so that the product of two remainders fits an exact decimal.
_PRIME = 999_999_999_999_999_989


def predict_launches(
    goods: DataFrame,
    movements: DataFrame,
    first_launch: date = date(2020, 7, 1),
    last_launch: date = date(2020, 11, 6),
    horizon_days: int = 56,
) -> DataFrame:
    """Return actual and predicted units over the first `horizon_days` for products launched in the inclusive range.

    The model is trained on products whose horizon ended before `first_launch` and uses only attributes as features.
    """
    early_units = sum_where(col("age") < horizon_days, "units")
    launches = (
        sales_by_age(movements)
        .groupBy(*PRODUCT_KEYS, "launch_day")
        .agg(early_units.alias("actual_units"))
    )
    attributes = build_product_master(
        goods, [*_CATEGORICAL_COLUMNS, *_SCORE_COLUMNS, "sellprice", "selltpt"]
    )
    products = _encode_attributes(checkpoint(launches.join(attributes, PRODUCT_KEYS)))
    train_df = products.filter(
        col("launch_day") <= date_literal(first_launch - timedelta(horizon_days))
    )
    test_df = products.filter(
        col("launch_day").between(date_literal(first_launch), date_literal(last_launch))
    )
    predictions = predict_units(
        train_df, test_df, "actual_units", "predicted_units", penalty=0.05
    )
    return predictions.select(
        *PRODUCT_KEYS, "launch_day", "actual_units", "predicted_units"
    )


def _encode_attributes(products: DataFrame) -> DataFrame:
    """Encode product attributes as a `features` vector.

    Categorical columns are hashed so that dirty values can't increase the dimensionality. Each numeric feature has an
    indicator for missing or unparseable values.
    """
    numeric_features = {
        **{name: clip(parse_unsigned_decimal(name), 0, 10) for name in _SCORE_COLUMNS},
        "sellprice": log1p(parse_unsigned_decimal("sellprice")),
        "selltpt": clip(parse_integer("selltpt"), -50, 50),
    }
    features = {
        f"{name}_value": null_to_zero(value).cast("double")
        for name, value in numeric_features.items()
    }
    features |= {
        f"{name}_unknown": value.isNull() for name, value in numeric_features.items()
    }
    hashed = FeatureHasher(
        inputCols=_CATEGORICAL_COLUMNS,
        outputCol="labels",
        numFeatures=_NUM_HASH_FEATURES,
    ).transform(products)
    return with_features(hashed.withColumns(features), [*features, "labels"])


def score_effects(goods: DataFrame, movements: DataFrame) -> DataFrame:
    """Fit an OLS regression of ln(units sold) on the ordering and operations scores for each mid-level category.

    The fit is solved in closed form from means and covariances, so it runs as an ordinary aggregation. It is null if
    the category has fewer than five products or the two scores are collinear.
    """
    scores = build_product_master(goods, ["midlei", *_SCORE_COLUMNS]).withColumns(
        {name: parse_unsigned_decimal(name) for name in _SCORE_COLUMNS}
    )
    products = (
        get_sales(movements)
        .groupBy(*PRODUCT_KEYS)
        .agg(F.sum("units").alias("units"))
        .join(scores, PRODUCT_KEYS)
    )

    x, z = map(col, _SCORE_COLUMNS)
    y = log("units")
    xx, xz, zz, xy, zy = (
        covar_pop(*pair) for pair in ((x, x), (x, z), (z, z), (x, y), (z, y))
    )
    x_coef = try_divide(zz * xy - xz * zy, xx * zz - xz * xz)
    z_coef = try_divide(xx * zy - xz * xy, xx * zz - xz * xz)
    fit = {
        "intercept": avg(y)
        - x_coef * avg(x.cast("double"))
        - z_coef * avg(z.cast("double")),
        "ding_effect": x_coef,
        "yunying_effect": z_coef,
        "r_squared": when(
            F.min("units") < F.max("units"),
            try_divide(x_coef * xy + z_coef * zy, var_pop(y)),
        ),
    }
    has_fit = (count("*") >= _MIN_PRODUCTS) & ~_is_collinear(x, z)
    return (
        products.filter(all_not_null(*_SCORE_COLUMNS))
        .groupBy("midlei")
        .agg(
            count("*").alias("products"),
            has_fit.alias("has_fit"),
            *(fit[name].alias(name) for name in fit),
        )
        .select(
            "midlei",
            "products",
            *(when(col("has_fit"), col(name)).alias(name) for name in fit),
        )
    )


def _is_collinear(x: Column, z: Column) -> Column:
    """Check whether a group's points are collinear, i.e. the determinant of their covariance matrix is zero.

    Doubles can't distinguish zero from rounding error, and the exact determinant overflows every numeric type. The
    values are therefore scaled to integer hundredths and the determinant is computed modulo a large prime.
    """

    def mod_prime(number: Column) -> Column:
        return pmod(number, lit(_PRIME)).cast("decimal(18,0)")

    def scaled_cov(a: Column, b: Column) -> Column:
        return mod_prime(
            mod_prime(count("*")) * mod_prime(F.sum(a * b))
            - mod_prime(F.sum(a)) * mod_prime(F.sum(b))
        )

    x, z = ((value * 100).cast("decimal(11,0)") for value in (x, z))
    return (
        mod_prime(
            scaled_cov(x, x) * scaled_cov(z, z) - scaled_cov(x, z) * scaled_cov(x, z)
        )
        == 0
    )


def launch_sales_prediction(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Predict new products' first eight weeks of sales from their scores, price and other attributes."""
    goods = read_table(spark, data_dir, "goods")
    movements = read_table(spark, data_dir, "stock_moves")
    # Use launches from the last six months that have a full eight weeks of history.
    return predict_launches(
        goods, movements, report_day - timedelta(183), report_day - timedelta(55)
    )


def score_effect_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the ordering and operations scores explain sales in each product category."""
    return score_effects(
        read_table(spark, data_dir, "goods"), read_table(spark, data_dir, "stock_moves")
    )
