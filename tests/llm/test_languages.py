import os

import pytest
from pyspark.sql import functions as F

from hirelens.llm import languages

#: A few everyday words of each language, from which the test makes up texts.
WORDS = {
    "en": "the house is near a river and we walk there with our friends every morning when weather allows",
    "de": "das haus steht nicht weit vom fluss und wir gehen jeden morgen mit unseren freunden dorthin wenn es schön ist",
    "fr": "la maison est près de la rivière et nous y allons chaque matin avec nos amis quand il fait beau",
    "es": "la casa está cerca del río y caminamos allí cada mañana con nuestros amigos cuando hace buen tiempo",
}


@pytest.fixture(scope="module")
def texts(spark):
    import random

    rng = random.Random(2)
    rows = []
    for i in range(400):
        lang = ["en", "de", "fr", "es"][i % 4]
        declared = lang if i % 10 else "fr"  # a tenth is declared as French whatever it is
        rows.append((i, " ".join(rng.choice(WORDS[lang].split()) for _ in range(20)), declared, f"h{i % 4}", "x", lang))
    rows += [(400, None, "en", "h1", "x", "und"), (401, "12 !?", "en", None, None, "und"), (402, "", None, None, None, "und")]
    rows += [(403, "amis", None, None, None, "fr"), (0, *rows[0][1:])]
    return spark.createDataFrame(rows, "key long, text string, declared string, host string, suffix string, language string")


def test_texts_outweigh_wrong_declarations(texts):
    truth = texts.distinct().select("key", F.col("language").alias("truth"))
    found = languages.identify_languages(texts)
    assert found.count() == texts.count()
    assert found.join(truth, "key").where("language = truth").count() >= 0.99 * texts.count()
    assert found.where("key in (400, 401, 402) and language != 'und'").count() == 0


#: Sentences that are in no sample, by language.
SENTENCES = [
    ("und", "Дом стоит недалеко от реки, и мы ходим туда каждое утро."),
    ("und", "我们每天早上都和朋友们一起去河边散步。"),
    ("und", "البيت قريب من النهر ونمشي إليه كل صباح."),
    ("und", "Dom stoi niedaleko rzeki i chodzimy tam każdego ranka z przyjaciółmi."),
    ("und", "La casa è vicino al fiume e ci andiamo ogni mattina con i nostri amici."),
    ("und", "A casa fica perto do rio e caminhamos até lá todas as manhãs com os nossos amigos."),
    ("und", "Het huis staat dicht bij de rivier en we lopen er elke ochtend heen met onze vrienden."),
    ("en", "Thanks for the help!"),
    ("de", "Er kam wieder zu spät."),
    ("fr", "Il est encore en retard."),
    ("es", "Llegó tarde otra vez."),
]


@pytest.mark.parametrize("declared", [None, "own"])
def test_other_languages_are_unknown_and_short_texts_stay(spark, declared):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    known = documents.selectExpr("-1 - doc_id key", "text", "lang declared", "source host", "'' suffix")
    rows = [(k, text, declared and language, None, "") for k, (language, text) in enumerate(SENTENCES)]
    found = languages.identify_languages(known.union(spark.createDataFrame(rows, known.schema)))
    assert [r.language for r in found.where("key >= 0").orderBy("key").collect()] == [language for language, _ in SENTENCES]
    assert found.where("key < 0 and language = 'und'").join(known.where("text rlike '[a-z]'"), "key").isEmpty()


def test_empty_table(texts):
    assert languages.identify_languages(texts.limit(0)).count() == 0


def test_pages_and_documents_keep_every_row(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pages = languages.page_languages(spark, folder)
    declared = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", F.regexp_extract("html", 'lang="(..)"', 1).alias("tag"))
    assert pages.join(declared, "page_id").where("language = tag").count() > 0.95 * declared.count() == 0.95 * pages.count()
    docs = languages.document_languages(spark, folder)
    assert docs.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
