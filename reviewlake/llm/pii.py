"""Replace personal data in texts with consistent surrogates.

Each detected entity (mail address, IP address, phone, card or identity number,
access token, word of a name) gets a made-up value of the same kind and
format, drawn by a keyed digest: the same entity always gets the same surrogate,
in every text, and nobody without the key can recompute it. Distinct entities
are checked for surrogates that clash with each other or with a real entity, and
drawn anew until none do.

A title tells a name: all capitalised words after it, wherever they stand in the
same text. Each word has its own surrogate, so that a full name and a surname
alone still point to the same person.

All of it is DataFrame work. Distinct entities are reduced before they are
joined, so one that fills a third of all texts costs one row for each task.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.session import materialize
from reviewlake.sources.tables import read_table

_MALE = "Mr|Mister|Herr|Señor|Monsieur|Sir|Господин"
_FEMALE = "Mrs|Ms|Miss|Frau|Señora|Sra|Dra|Madame|Mme|Mademoiselle|Mlle|Госпожа"
_TITLE = rf"(?:{_MALE}|{_FEMALE}|Mx|Dr|Doctor|Doktor|Docteur|Prof|Professor|Professeur|Доктор|Профессор)\.? "
# A word of a name, such as Smith, O'Brien or Jean-Luc; what stands between such words: initials and particles.
_WORD = rf"(?!{_TITLE})\p{{Lu}}(?:['’]\p{{Lu}})?\p{{L}}++(?:-\p{{Lu}}\p{{L}}++)*+(?![\p{{L}}\p{{N}}_])"
_BETWEEN = r"(?:(?:\p{Lu}\.|von|van|zu|de|der|den|del|della|di|da|dos|du|la|le|bin|ibn|al) ?){0,3}"
NAMED = rf"(?<![\p{{L}}\p{{N}}_])(?:{_TITLE})+{_BETWEEN}{_WORD}(?: {_BETWEEN}{_WORD})*+"
PATTERN = "|".join([
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.)+\p{L}{2,}",
    r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    r"(?<!\w)[0-9a-fA-F]{32,}+(?!\w)",
    r"(?<!\w)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)",
    r"(?<!\w)\d{3}-\d{2}-\d{4}(?!\w)",
    r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}(?!\w)",
    r"(?<!\w)\+\d{1,3}[ .-]?\d{7,12}(?!\w)",
])

# Syllables of made-up names, by script; 16 of each, as many as a hexadecimal digit tells apart.
_LATIN = "ba de fi go lu ma ne ri so ta va ke lo mi no ra".split()
_CYRILLIC = "ба де фи го лу ма не ри со та ва ке ло ми но ра".split()


def _kind(value: Column) -> Column:
    return (
        F.when(value.contains("@"), "mail")
        .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "address")
        .when(value.rlike("^[0-9a-fA-F]{32,}$") & ~value.rlike(r"^\d{1,19}$"), "token")
        .when(value.rlike(r"^[+(\d]"), "number")
        .when(value.rlike(rf"^(?:{_TITLE})*(?:{_FEMALE})\.? "), "woman")
        .otherwise("man")
    )


def _identity(kind: Column, value: Column) -> Column:
    """What stays the same when an entity is written in another way."""
    return (
        F.when(kind == "number", F.regexp_replace(value, r"\D", ""))
        .when(kind.isin("man", "woman"), F.regexp_extract(value, r"\S+$", 0))
        .otherwise(F.lower(value))
    )


def _digit(digest: Column, at: Column | int) -> Column:
    return F.conv(F.substring(digest, F.lit(at) if isinstance(at, int) else at, F.lit(2)), 16, 10).cast("int")


def _checksum(digits: Column) -> Column:
    """Luhn sum of a number, which tells valid card numbers."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = 2 * digit
        return total + F.when(i % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _drawn(kind: Column, identity: Column, attempt: Column, key: str) -> Column:
    """Surrogate of an entity's identity, of the same kind.

    Names and numbers get longer with the attempts, so that there are enough of
    them for any number of entities. Numbers keep their length at first.
    """
    seed = F.concat_ws("|", F.lit(key), kind, identity, attempt.cast("string"))
    length = F.length(identity) + F.when(kind == "number", F.greatest(attempt - 2, F.lit(0))).otherwise(0)
    digest = F.array_join(F.transform(
        F.sequence(F.lit(0), F.floor(length / 30).cast("int")), lambda i: F.sha2(F.concat_ws("|", seed, i.cast("string")), 256)), "")
    # The first digit tells a country or card issuer and stays; the last keeps the checksum.
    loose = F.concat(F.substring(identity, 1, 1), F.array_join(F.transform(
        F.sequence(F.lit(2), F.greatest(length, F.lit(2))), lambda i: (_digit(digest, 2 * i - 3) % 10).cast("string")), ""))
    last = F.pmod(F.substring(loose, -1, 1).cast("int") + _checksum(identity) - _checksum(loose), F.lit(10))
    number = F.concat(F.substring(loose, F.lit(1), length - 1), last.cast("string"))
    address = F.concat_ws(".", *[(_digit(digest, i) % 254 + 1).cast("string") for i in (1, 3, 5, 7)])

    def name(syllables: list[str], ends: tuple[str, str]) -> Column:
        parts = F.array(*map(F.lit, syllables))
        chosen = F.transform(F.sequence(F.lit(1), F.least(4 + 2 * attempt, F.lit(64))), lambda i: F.get(
            parts, F.conv(F.substring(digest, i, F.lit(1)), 16, 10).cast("int")))
        return F.initcap(F.concat(F.array_join(chosen, ""), F.when(kind == "woman", ends[0]).otherwise(ends[1])))

    cyrillic = identity.rlike(r"\p{IsCyrillic}")
    return (
        F.when(kind == "mail", F.concat(F.lit("user."), F.substring(digest, 1, 16), F.lit("@example.org")))
        .when(kind == "address", address)
        .when(kind == "token", F.substring(digest, F.lit(1), length))
        .when(kind == "number", number)
        .otherwise(F.when(cyrillic, name(_CYRILLIC, ("на", "н"))).otherwise(name(_LATIN, ("na", "n"))))
    )


def _written(kind: Column, value: Column, surrogate: Column) -> Column:
    """A surrogate in the format in which the entity was written; digits beyond its length follow at the end."""
    places = F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.when(
        F.substring(value, i, F.lit(1)).rlike(r"\d"),
        F.substring(surrogate, F.length(F.regexp_replace(F.substring(value, F.lit(1), i), r"\D", "")), F.lit(1)),
    ).otherwise(F.substring(value, i, F.lit(1))))
    return (
        F.when(kind == "number", F.concat(F.array_join(places, ""), F.substring(
            surrogate, F.length(F.regexp_replace(value, r"\D", "")) + 1, F.length(surrogate))))
        .when(kind.isin("man", "woman"), F.concat(F.regexp_extract(value, r"^.*\s", 0), surrogate))
        .when((kind == "token") & (value == F.upper(value)), F.upper(surrogate))
        .otherwise(surrogate)
    )


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Surrogate of each distinct ``kind`` and ``identity``; no two alike, none equal to a real one of its kind."""
    real = entities.select("kind", F.col("identity").alias("surrogate"))
    drawn = entities.select("kind", "identity", F.lit(0).alias("attempt"))
    while True:
        drawn = materialize(drawn.withColumn(
            "surrogate", _drawn(F.col("kind"), F.col("identity"), F.col("attempt"), key)))
        owners = drawn.groupBy("kind", "surrogate").agg(F.min("identity").alias("owner"), F.count(F.lit(1)).alias("n"))
        taken = owners.join(real.withColumn("_real", F.lit(True)), ["kind", "surrogate"], "left").filter(
            (F.col("n") > 1) | F.col("_real"))
        clashes = drawn.join(taken, ["kind", "surrogate"]).filter(
            F.col("_real") | (F.col("identity") != F.col("owner"))).select("kind", "identity", F.lit(1).alias("_again"))
        clashes = materialize(clashes)
        if clashes.isEmpty():
            return drawn.select("kind", "identity", "surrogate")
        drawn = drawn.join(clashes, ["kind", "identity"], "left").select(
            "kind", "identity", (F.col("attempt") + F.coalesce("_again", F.lit(0))).alias("attempt"))


def _patterns(text: Column) -> tuple[Column, Column]:
    """Names with titles in a text, and the pattern of all its entities, in which each word of these names is one."""
    named = F.regexp_extract_all(text, F.lit(NAMED), F.lit(0))
    words = F.array_distinct(F.regexp_extract_all(F.array_join(named, "\n"), F.lit(rf"(?<![\p{{L}}'’-]){_WORD}"), F.lit(0)))
    either = F.concat(F.lit(rf"{PATTERN}|(?<![\p{{L}}\p{{N}}_])(?:{_TITLE})*(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}_])"))
    return named, F.when(F.size(words) > 0, either).otherwise(PATTERN)


def _with_title(value: Column, named: Column) -> Column:
    """A word of a name as its text first writes it with a title that tells man or woman; other values as they are."""
    gendered = rf"^(?:{_TITLE})*(?:{_MALE}|{_FEMALE})\.? "
    word = F.regexp_extract(value, r"\S+$", 0)
    first = F.get(F.filter(named, lambda n: n.rlike(gendered) & F.array_contains(F.split(n, " "), word)), F.lit(0))
    return F.when(value.rlike(r"^\p{Lu}[^@\d]*$") & ~value.rlike(gendered), F.coalesce(first, value)).otherwise(value)


def replace_entities(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace every detected entity in every whole text.

    Returns one row for each row of ``docs``, whatever its keys: ``key``, ``text``
    with surrogates, and ``n_entities``, in which each word of a name counts. A text without entities, empty or null,
    stays as it is. ``secret`` keys the surrogates: keep it private, and reuse it
    to get the same surrogates in another run. Other columns of ``docs`` are not
    returned.
    """
    rows = docs.select(key, F.col(text).alias("text"))
    has = F.coalesce(F.col("text").rlike(f"{PATTERN}|{NAMED}"), F.lit(False))
    named, pattern = _patterns(F.col("text"))
    private = rows.filter(has).withColumn("digest", F.md5("text")).withColumn("pattern", pattern)
    value = F.col("value")
    # Equal texts share one list of surrogates.
    found = F.transform(F.regexp_extract_all("text", F.col("pattern"), F.lit(0)), lambda v: F.struct(
        v.alias("value"), _kind(_with_title(v, F.col("named"))).alias("kind")))
    mentions = private.withColumn("named", named).select("digest", F.posexplode(found).alias("at", "found")).select(
        "digest", "at", "found.*").distinct()
    mentions = materialize(mentions.withColumn("identity", _identity(F.col("kind"), value)))
    names = surrogates(mentions.select("kind", "identity").distinct(), secret)
    replaced = mentions.join(names, ["kind", "identity"]).groupBy("digest").agg(F.array_sort(F.collect_list(
        F.struct("at", _written(F.col("kind"), value, F.col("surrogate")).alias("new")))).alias("new"))
    between = F.split("text", F.col("pattern"), -1)
    # One more piece of text than entities: the last is followed by nothing.
    whole = F.array_join(F.zip_with(between, "new", lambda a, b: F.concat(a, F.coalesce(b["new"], F.lit("")))), "")
    changed = private.join(replaced, "digest", "left").select(
        key, F.coalesce(whole, "text").alias("text"),
        F.when(F.col("new").isNull(), 0).otherwise(F.size("new")).cast("long").alias("n_entities"))
    return changed.unionByName(rows.filter(~has).withColumn("n_entities", F.lit(0).cast("long")))


def default_secret() -> str:
    """Key of the surrogates, from SURROGATE_KEY; without it, a fixed one that suits tests only."""
    return os.environ.get("SURROGATE_KEY", "no secret")


def private_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates for personal data."""
    return replace_entities(read_table(spark, tables_dir, "documents"), default_secret())
