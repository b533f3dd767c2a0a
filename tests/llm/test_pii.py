"""Surrogates on made-up personal data."""

import re

from pyspark.sql import functions as F

from reviewlake.llm import pii

# All persons, numbers and tokens here are made up for the test.
ROWS = [
    (1, "Write to Ann.Lee@mail.example.com or ann.lee@mail.example.com, call +1 (212) 555-0147 now."),
    (2, "Card 4111 1111 1111 1111, again 4111111111111111; host 10.1.2.3; version 1.2.3 of 2024."),
    (3, 'token = "04DBEBAB91AB85687D33EEAAF9AC699E1188F962" end'),
    (4, "Frau Schmidt met Herr Schmidt and Госпожа Иванова."),
    (5, "Nothing private: 12 apples, 3.5 kg, 2026-07-01."),
    (6, None), (7, ""), (None, "x 10.1.2.3"), (7, "x 10.1.2.3"), (7, "x 10.1.2.3"),
    (8, "a@b.example.com " * 2000),
]


def luhn(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10


def test_surrogates_keep_kind_format_and_identity(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("kind", F.lit("x"))
    found = pii.replace_entities(docs, "k").collect()
    assert len(found) == len(ROWS)
    text = {r.doc_id: r.text for r in found if r.doc_id != 7}
    assert {r.text for r in found if r.doc_id == 7} == {"", text[None]}
    mails = re.findall(r"\S+@example\.org", text[1])
    assert len(mails) == 2 and mails[0] == mails[1].rstrip(",") or mails[0].rstrip(",") == mails[1].rstrip(",")
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4} now\.$", text[1]) and "555-0147" not in text[1]
    spaced, plain, host = re.fullmatch(
        r"Card (4\d{3} \d{4} \d{4} \d{4}), again (\d{16}); host (\S+); version 1\.2\.3 of 2024\.", text[2]).groups()
    assert spaced.replace(" ", "") == plain != "4111111111111111" and luhn(plain) == 0
    assert text[None] == f"x {host}" and host != "10.1.2.3"
    assert re.fullmatch(r'token = "[0-9A-F]{40}" end', text[3]) and text[3] != ROWS[2][1]
    assert re.fullmatch(r"Frau [A-Z][a-z]+na met Herr [A-Z][a-z]+n and Госпожа [А-Я][а-я]+на\.", text[4])
    assert "Schmidt" not in text[4] and "Иванова" not in text[4]
    assert text[5] == ROWS[4][1] and text[6] is None
    assert len(set(text[8].split())) == 1 and len(text[8].split()) == 2000


def test_distinct_entities_stay_distinct(spark):
    """Few possible surrogates for many entities: all draws clash at first."""
    rows = spark.range(60).select(F.lit("number").alias("kind"), F.format_string("3%02d", "id").alias("identity"))
    found = pii.surrogates(rows.limit(5), "k").collect()
    assert len({r.surrogate for r in found}) == 5
    assert not {r.surrogate for r in found} & {r.identity for r in found}


def test_whole_names_and_later_mentions(spark):
    # Persons and numbers are made up for the test.
    rows = [
        (1, "Mr. John Smith and Mr. John Miller met Prof. Dr. Anna-Lena O'Brien. Smith's friend O'Brien left; Smithson and smith stayed."),
        (2, "Call +14155550147 or +1 (415) 555-0147. Dr. J. Smith Mr. Smith"),
        (3, "Smith without a title. Mr. smith, Mr. Smith2"),
        (4, "Ms. Mary Jones came. Dr. Jones spoke, then Jones and Mary left."),
    ]
    text = {r.doc_id: r.text for r in pii.replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    name = "([A-Z][a-z]+)"
    john, smith, john2, miller, anna, brien, smith2, brien2 = re.fullmatch(
        rf"Mr\. {name} {name} and Mr\. {name} {name} met Prof\. Dr\. {name} {name}\. {name}'s friend {name} left; "
        r"Smithson and smith stayed\.", text[1]).groups()
    assert john == john2 and smith == smith2 and brien == brien2
    assert len({john, smith, miller, anna, brien, "John", "Smith", "Miller", "Anna"}) == 9
    plain, spaced, dr, mr = re.fullmatch(rf"Call (\+\d{{11}}) or (\+\d \(\d+\) \d+-\d+)\. Dr\. J\. {name} Mr\. {name}", text[2]).groups()
    assert plain == re.sub(r"[^+\d]", "", spaced) != "+14155550147" and dr == mr == smith
    assert text[3] == rows[2][1]
    mary, jones, *later = re.fullmatch(
        rf"Ms\. {name} {name} came\. Dr\. {name} spoke, then {name} and {name} left\.", text[4]).groups()
    assert later == [jones, jones, mary] and jones.endswith("na") and not {mary, jones} & {"Mary", "Jones"}


def test_more_entities_than_first_draws(spark):
    """There are 65,536 names of four syllables, and ten numbers of three digits that start with 3 and keep a checksum."""
    names = spark.range(70_000).select(F.lit("man").alias("kind"), F.format_string("N%d", "id").alias("identity"))
    numbers = spark.range(60).select(F.lit("number").alias("kind"), F.format_string("3%02d", "id").alias("identity"))
    found = pii.surrogates(names.unionByName(numbers), "k")
    assert found.select("kind", "surrogate").distinct().count() == found.count() == 70_060
    assert found.join(numbers.select("kind", F.col("identity").alias("surrogate")), ["kind", "surrogate"]).count() == 0


def test_longer_number_is_written_whole(spark):
    row = spark.range(1).select(pii._written(F.lit("number"), F.lit("(12) 34-5"), F.lit("9876543")).alias("new")).first()
    assert row.new == "(98) 76-543"


def test_key_decides(spark):
    docs = spark.createDataFrame(ROWS[:1], "doc_id long, text string")
    first, again, other = (pii.replace_entities(docs, k).first().text for k in ("a", "a", "b"))
    assert first == again != other


def test_empty_table(spark):
    assert pii.replace_entities(spark.createDataFrame([], "doc_id long, text string"), "k").count() == 0
