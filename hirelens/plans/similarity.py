"""Re-posted adverts: clusters of linked listings and near-duplicate texts."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, MinHashLSH, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.operators.components import connected_components
from hirelens.operators.membership import rows_that_may_pass
from hirelens.operators.versions import stored_once
from hirelens.session import checkpoint_dir

KEY = "data_job_id"


# ---------------------------------------------------------------- repost clusters


def _link_keys(jobs: DataFrame) -> DataFrame:
    """(id, key) memberships: one key per shared scraper token and one per
    (company, text) pair, both as SHA-256 digests; every id also appears with
    a NULL key so that unlinked ids form clusters of one."""
    rows = jobs.where(F.col(KEY).isNotNull())
    token = F.when(F.col("job_id").isNotNull(), F.sha2(F.concat(F.lit("j:"), F.col("job_id")), 256))
    advert = F.when(
        F.col("company_name").isNotNull() & F.col("description").isNotNull(),
        F.sha2(
            F.concat(
                F.lit("c:"), F.length("company_name").cast("string"), F.lit(":"), F.col("company_name"),
                F.col("description"),
            ),
            256,
        ),
    )
    keys = F.array(token, advert, F.lit(None).cast("string"))
    return rows.select(F.col(KEY).alias("node"), F.explode(keys).alias("key"))


def repost_clusters(jobs: DataFrame) -> DataFrame:
    """Each listing id with the least id of its cluster and the cluster's
    size, where ids sharing a scraper token, or the same company and advert
    text, are linked, transitively."""
    components = connected_components(_link_keys(jobs), "node", "key")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias(KEY), F.col("component").alias("cluster_id"), "cluster_size"
    )


# ---------------------------------------------------------------- near duplicates

SHINGLE_WORDS = 5


def words(text: Column) -> Column:
    """The lower-cased text split at (Unicode) white space, empty pieces dropped."""
    return F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda w: F.length(w) > 0)


def with_shingles(df: DataFrame, words_col: str, out: str) -> DataFrame:
    """Adds ``out``: the distinct runs of ``SHINGLE_WORDS`` consecutive
    words (Spark ML's n-grams, linear in the text length); a text shorter
    than that is one shingle of all its words."""
    grams = NGram(n=SHINGLE_WORDS, inputCol=words_col, outputCol="_grams").transform(df)
    short = F.array(F.array_join(F.col(words_col), " "))
    chosen = F.when(F.size(words_col) < SHINGLE_WORDS, short).otherwise(F.col("_grams"))
    return grams.withColumn(out, F.array_distinct(chosen)).drop("_grams")


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def _texts_of_ids(jobs: DataFrame) -> DataFrame:
    """(id, digest of its text) of every listing that has both."""
    rows = jobs.where(F.col(KEY).isNotNull() & F.col("description").isNotNull())
    return rows.select(KEY, F.sha2("description", 256).alias("_text"))


def _shingled_texts(adverts: DataFrame) -> DataFrame:
    """(_text, _key, _sh) of every distinct text: its digest, a short hash of it and its shingles."""
    texts = adverts.groupBy(F.sha2("description", 256).alias("_text")).agg(F.any_value("description").alias("_desc"))
    texts = texts.select("_text", F.xxhash64("_desc").alias("_key"), words(F.col("_desc")).alias("_words"))
    return with_shingles(texts, "_words", "_sh").select("_text", "_key", "_sh")


def near_duplicate_texts(
    jobs: DataFrame, threshold: float = 0.7, bands: int = 16, rows_per_band: int = 8, seed: int = 17
) -> DataFrame:
    """Pairs (_a, _b) of digests of differing advert texts whose 5-word shingle
    sets have a Jaccard ``similarity`` of at least ``threshold``.

    Texts are reduced to distinct texts first (re-posts share one). Each
    distinct text gets ``bands * rows_per_band`` MinHash values (Spark ML);
    two texts become candidates when all values of some band agree, which
    for 16 bands of 8 finds a pair of similarity 0.9 with probability
    0.9999. Candidates are found by an equi-join on a hash of the band and its
    values, which moves only numbers. Pairs whose sets differ too much in size are
    dropped. The shingles of the texts in the others are made anew, since most texts
    are in no pair, and give the exact Jaccard similarity, computed on their 64-bit hashes.
    """
    checkpoint_dir(jobs.sparkSession)
    adverts = jobs.where(F.col(KEY).isNotNull() & F.col("description").isNotNull()).select("description")
    texts = _shingled_texts(adverts)
    featured = HashingTF(inputCol="_sh", outputCol="_tf", numFeatures=1 << 22, binary=True).transform(texts)
    lsh = MinHashLSH(inputCol="_tf", outputCol="_mh", numHashTables=bands * rows_per_band, seed=seed).fit(featured)
    signed = lsh.transform(featured).select(
        "_key", F.size("_sh").alias("_size"), F.transform("_mh", lambda v: vector_to_array(v)[0]).alias("_sig")
    )
    # one column for each band: a lambda over the bands would compute the MinHash values anew for each
    buckets = F.array(*[F.xxhash64(F.lit(b), F.slice("_sig", b * rows_per_band + 1, rows_per_band)) for b in range(bands)])
    signed = stored_once(signed.select("_key", "_size", buckets.alias("_buckets")), "text-buckets")

    placed = signed.select(F.explode("_buckets").alias("_bucket"), "_key", "_size")
    left = placed.select("_bucket", F.col("_key").alias("_ka"), F.col("_size").alias("_na"))
    right = placed.select("_bucket", F.col("_key").alias("_kb"), F.col("_size").alias("_nb"))
    candidates = (
        left.join(right, "_bucket")
        .where((F.col("_ka") < F.col("_kb")) & (F.least("_na", "_nb") >= threshold * F.greatest("_na", "_nb")))
        .select("_ka", "_kb")
        .distinct()
    )
    candidates = stored_once(candidates, "text-pairs")

    paired = candidates.select(F.explode(F.array("_ka", "_kb")).alias("_key"))
    wanted = rows_that_may_pass(adverts.withColumn("_key", F.xxhash64("description")), "_key", paired)
    sets = _shingled_texts(wanted).select("_text", "_key", F.transform("_sh", lambda s: F.xxhash64(s)).alias("_set"))
    sets = stored_once(sets, "text-shingles")
    return (
        candidates.join(sets.select(F.col("_key").alias("_ka"), F.col("_text").alias("_ta"), F.col("_set").alias("_sa")), "_ka")
        .join(sets.select(F.col("_key").alias("_kb"), F.col("_text").alias("_tb"), F.col("_set").alias("_sb")), "_kb")
        .select(F.least("_ta", "_tb").alias("_a"), F.greatest("_ta", "_tb").alias("_b"), jaccard(F.col("_sa"), F.col("_sb")).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )


def near_duplicate_postings(jobs: DataFrame) -> DataFrame:
    """Pairs of listings (id_a < id_b) that carry the two texts of a pair of
    :func:`near_duplicate_texts`.

    A text with many re-posts gives a pair for each of them;
    :func:`near_duplicate_clusters` says the same with one row per listing.
    """
    docs = _texts_of_ids(jobs)
    pairs = (
        near_duplicate_texts(jobs)
        .join(docs.select(F.col("_text").alias("_a"), F.col(KEY).alias("_ia")), "_a")
        .join(docs.select(F.col("_text").alias("_b"), F.col(KEY).alias("_ib")), "_b")
        .where(F.col("_ia") != F.col("_ib"))
        .select(F.least("_ia", "_ib").alias("id_a"), F.greatest("_ia", "_ib").alias("id_b"), "similarity")
    )
    return pairs.groupBy("id_a", "id_b").agg(F.max("similarity").alias("similarity"))


def near_duplicate_clusters(jobs: DataFrame) -> DataFrame:
    """Clusters of lightly edited re-posts: per listing id the least and the
    greatest id of its cluster and the cluster's number of ids.

    Ids are linked, over any number of steps, by identical texts and by pairs
    of :func:`near_duplicate_texts`. Clusters of identical texts only are left
    out. A pair of texts links one id of each, since the others share theirs; listings
    whose text is in no pair stay out of the search for clusters.
    """
    docs = stored_once(_texts_of_ids(jobs).distinct(), "advert-texts")
    # the ids of a text are all linked, so that its least one stands for the text
    texts = stored_once(docs.groupBy("_text").agg(F.min(KEY).alias("node"), F.max(KEY).alias("last")), "text-ids")
    nodes = stored_once(docs.join(texts, "_text").select(KEY, "node"), "advert-nodes")
    first = nodes.groupBy(KEY).agg(F.min("node").alias("key"), F.max("node").alias("other"))

    side = lambda x: texts.select(F.col("_text").alias(f"_{x}"), F.col("node").alias(f"node_{x}"), F.col("last").alias(f"last_{x}"))
    pairs = near_duplicate_texts(jobs).select("_a", "_b").join(side("a"), "_a").join(side("b"), "_b")
    pairs = stored_once(pairs.drop("_a", "_b").distinct(), "edited-texts")
    # only texts in a pair and those of ids with several texts take part; each key is a node itself
    several = nodes.join(first.where("key < other"), KEY).select("node", "key")
    links = pairs.select(F.explode(F.array("node_a", "node_b")).alias("node"), F.col("node_a").alias("key")).union(several)
    components = connected_components(links)

    # two texts of one and the same id are no link
    edited = pairs.where(F.least("node_a", "node_b") < F.greatest("last_a", "last_b")).select(F.col("node_a").alias("node"))
    kept = components.join(edited, "node", "left_semi").select("component").distinct()
    components = components.join(kept, "component", "left_semi")
    members = first.join(components.withColumnRenamed("node", "key"), "key").select(KEY, "component")
    sizes = members.groupBy("component").agg(F.max(KEY).alias("max_job_id"), F.count(F.lit(1)).alias("cluster_size"))
    return members.join(sizes, "component").select(KEY, F.col("component").alias("cluster_id"), "max_job_id", "cluster_size")
