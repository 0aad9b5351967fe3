"""What a skill adds to pay, other skills and seniority being equal.

Plain averages mix these up: a skill that mostly senior listings ask for looks well paid.
Here one ridge regression explains the logarithm of pay by all skills of a listing and
its title class at once.
"""

from __future__ import annotations

from math import expm1

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import is_plain_decimal, quoted_items
from hirelens.operators.labels import rule_hits
from hirelens.operators.versions import stored_once

OUTPUT = "skill string, paid_postings long, premium_perc double"
#: No skill is left out of the vocabulary.
ALL_TERMS = 2**31 - 1


def paid_features(jobs: DataFrame, title_rules: DataFrame) -> DataFrame:
    """``log_pay``, ``skills`` and ``effects`` of every listing with plain pay above 0.

    ``effects`` name all that may change the pay: 's' and the skill, 'c' and the title class.
    """
    pay = F.when(is_plain_decimal("salary_standardized"), F.col("salary_standardized").cast("double"))
    skills = F.coalesce(F.array_distinct(quoted_items("description_tokens")), F.array().cast("array<string>"))
    paid = jobs.select("title", pay.alias("pay"), skills.alias("skills")).where("pay > 0")
    labels = title_rules.groupBy("rule_order").agg(F.min("label").alias("label"))
    classes = rule_hits(paid.select("title"), "title", title_rules, case_blind=True).join(labels, "rule_order").select("title", "label")
    own_class = F.when(F.col("label").isNotNull(), F.array(F.concat(F.lit("c"), "label"))).otherwise(F.array().cast("array<string>"))
    effects = F.concat(F.transform("skills", lambda s: F.concat(F.lit("s"), s)), own_class)
    return paid.join(classes, "title", "left").select(F.ln("pay").alias("log_pay"), "skills", effects.alias("effects"))


def skill_pay_premium(jobs: DataFrame, title_rules: DataFrame) -> DataFrame:
    """Per skill, the paid listings that ask for it and by how much it raises pay, in percent.

    log(pay) = base + one effect per skill + the effect of the title class. The fit has the
    least sum of squared errors plus sum of squared effects, so a skill that few listings
    ask for stays near 0. The model has one number per skill and class; listings stay
    where they are.
    """
    spark, rows = jobs.sparkSession, stored_once(paid_features(jobs, title_rules), "skill-premium")
    listings = rows.select(F.explode("skills").alias("skill")).groupBy("skill").agg(F.count("*").alias("paid_postings"))
    if listings.isEmpty():
        return spark.createDataFrame([], OUTPUT)
    words = CountVectorizer(inputCol="effects", outputCol="features", binary=True, vocabSize=ALL_TERMS).fit(rows)
    size = rows.agg(F.count("*").alias("n"), F.coalesce(F.stddev_samp("log_pay"), F.lit(0.0)).alias("deviation")).first()
    # Spark minimises the mean squared error / 2 and divides the weight of the penalty by the label's deviation
    model = LinearRegression(
        labelCol="log_pay", solver="l-bfgs", regParam=size.deviation / size.n, standardization=False, maxIter=1000, tol=1e-13
    ).fit(words.transform(rows))
    effects = zip(words.vocabulary, model.coefficients.toArray().tolist(), strict=True)
    premiums = [(name[1:], 100 * expm1(effect)) for name, effect in effects if name[0] == "s"]
    return listings.join(spark.createDataFrame(premiums, "skill string, premium_perc double"), "skill").select("skill", "paid_postings", "premium_perc")
