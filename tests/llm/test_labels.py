"""Languages without spaces or with capitals, and license names with errors. All texts are made up."""

from wavefold.llm.language_id import identify_languages
from wavefold.llm.license_scan import scan_licenses


def test_languages_of_other_scripts(spark):
    texts = {
        "zh": "今天天气很好我们去公园散步然后回家吃饭看书学习新的知识并且和朋友聊天" * 2,
        "ja": "きょうはとてもよいてんきなのでこうえんをさんぽしてからいえにかえりました" * 2,
        "ru": "мир и дом стоят у реки где дети играют",
        "en": "the house stands near the river where children play",
    }
    train = spark.createDataFrame([(i * 10 + j, t, lang) for i in range(20) for j, (lang, t) in enumerate(texts.items())], "doc_id long, text string, lang string")
    asked = {1: "我们和朋友去公园", 2: "いえにかえりました", 3: "МИР И ДОМ", 4: "Near The River", 5: "123"}
    docs = spark.createDataFrame(list(asked.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, train).collect()}
    assert found == {1: "zh", 2: "ja", 3: "ru", 4: "en", 5: "und"}


def test_an_error_in_a_short_license_name_is_another_word(spark):
    texts = ["a bit license", "the kit license", "with it license", "the MIT Licence", "the mit licnse", "Apache Licence"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in scan_licenses(docs).collect()}
    assert found == {0: "", 1: "", 2: "", 3: "mit", 4: "mit", 5: "apache"}
