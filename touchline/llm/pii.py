"""Replacement of personal data by consistent, keyed surrogates.

E-mail addresses, access tokens, IP addresses, card, phone and social security
numbers are found by pattern, names by a title or another cue before them.  Once
found, each word of a name is replaced wherever the text repeats it, with or
without the cue.  Each distinct entity gets one surrogate, derived from a secret
key: the same type, layout, script and letter case, for card numbers also the
same issuer digit and as valid a check digit, and for first names the gender of
the title.  Spellings of one number or address share a surrogate (coreference),
and so do "Mrs. Jane Doe" and "Mrs. Doe".  A table of all surrogates is checked
for collisions, with each other and with real entities, until different entities
have different surrogates.

Only DataFrame functions run here.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.storage import free_name, shuffle_partitions, stored

#: Patterns by type, most specific first.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "token": r"(?<![\p{L}\p{N}])(?:[0-9a-fA-F]{32,128}|AKIA[0-9A-Z]{16}|ghp_[0-9A-Za-z]{36}|sk-[0-9A-Za-z]{20,64})(?![\p{L}\p{N}])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "card": r"(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: What comes before a name, by the gender that it tells.
CUES = {
    "female": ["Mrs", "Ms", "Frau", "Señora", "Madame", "Mme", "Госпожа", "Κυρία"],
    "male": ["Mr", "Herr", "Señor", "Monsieur", "Господин", "Κύριος"],
    "": ["Dr", "Prof", "My name is", "my name is", "Name:", "name:", "Mein Name ist", "mein Name ist", "Mi nombre es",
         "mi nombre es", "Me llamo", "me llamo", "Je m'appelle", "je m'appelle", "Меня зовут", "меня зовут"],
}
_ALL_CUES = [cue for cues in CUES.values() for cue in cues]
_WORD = r"\p{Lu}\p{L}*+(?:['-]\p{L}{2,}+)*+"
NAME = rf"(?<!\p{{L}})(?:{'|'.join(_ALL_CUES)})\.? ({_WORD}(?: {_WORD}){{0,2}})"
#: By script: its letters, consonants, and for names 16 syllables and the endings of female, male and other ones.
SCRIPTS = {
    "cyrillic": (r"\p{IsCyrillic}", "бвгджзклмнпрстфх", "ба де фи го ха ке ли мо на пе ри со та ве ви зу", ("на", "н", "")),
    "greek": (r"\p{IsGreek}", "βγδζθκλμνπρστφχψ", "βα δε φι γο χα κε λι μο να πε ρι σο τα βε βι ζου", ("να", "νος", "")),
    "latin": (r"\p{L}", "bcdfghjkmnprstvz", "ba de fi go ha ke li mo na pe ri so ta ve wi zu", ("na", "n", "")),
}
_HEX = "0123456789abcdef"
_ROUNDS = 20


def entity_type(value: Column) -> Column:
    """Name of the first pattern that matches the whole entity; what no pattern matches is a name."""
    kind = F.lit("name")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def canonical(kind: Column, value: Column) -> Column:
    """One spelling for all layouts of an entity."""
    return (F.when(kind.isin("ip", "token"), value).when(kind.isin("name", "email"), F.lower(value))
            .otherwise(F.regexp_replace(value, r"\D", "")))


def _holds(text: Column, *parts: str) -> Column:
    """Whether a text has one of the parts; far quicker than a pattern."""
    return functools.reduce(Column.__or__, [F.contains(text, F.lit(part)) for part in parts])


def may_hold_entities(text: Column) -> Column:
    """Spares most texts the search: every entity has a digit, an @, a prefix, long hexadecimal digits or a cue."""
    return text.rlike("[0-9@]") | _holds(text, "AKIA", "ghp_", "sk-", *_ALL_CUES) | text.rlike("[a-fA-F]{32}")


def name_words(text: Column) -> Column:
    """(word, gender) of all names after a cue; only words before a surname have a gender."""
    def words(found: Column) -> Column:
        cue = F.regexp_extract(found, r"^\p{L}+", 0)
        gender = F.when(cue.isin(CUES["female"]), "female").when(cue.isin(CUES["male"]), "male")
        parts = F.split(F.regexp_extract(found, NAME, 1), " ")
        return F.transform(parts, lambda w, i: F.struct(w.alias("word"), F.when(i < F.size(parts) - 1, gender).alias("gender")))

    found = F.when(_holds(text, *_ALL_CUES), F.regexp_extract_all(text, F.lit(NAME), F.lit(0))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.flatten(F.transform(found, words)))


def _pattern(words: Column) -> Column:
    """What to replace in a text whose names have these words, also where they are in capitals."""
    known = F.array_join(F.array_union(words["word"], F.transform(words["word"], F.upper)), "|")
    return F.when(F.size(words) > 0, F.concat(F.lit(ANY + r"|(?<!\p{L})(?:"), known, F.lit(r")(?!\p{L}|['-]\p{L}{2})"))).otherwise(ANY)


def _nibble(digest: Column, place: int) -> Column:
    return F.conv(F.substring(digest, place, 1), 16, 10).cast("int")


def _check_sum(number: Column) -> Column:
    """Sum modulo 10 of a number's digits, every second one from the right doubled, as cards are checked."""
    digits = F.transform(F.reverse(F.regexp_extract_all(number, F.lit(r"\d"), F.lit(0))), lambda c, i: F.when(
        i % 2 == 0, c.cast("int")).otherwise(2 * c.cast("int") - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(digits, F.lit(0), lambda a, d: a + d) % 10


def surrogate(kind: Column, plain: Column, gender: Column, attempt: Column, key: str) -> Column:
    """Replacement for a canonical entity: as long, with the same kinds of characters."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, plain, attempt.cast("string")), 256)
    stream = F.concat(digest, *[F.sha2(F.concat(digest, F.lit(str(k))), 256) for k in range(3)])
    digits = F.translate(stream, _HEX, "0123456789274615")

    def replaced(text: Column) -> Column:
        def other(c: Column, i: Column) -> Column:
            new = F.when(c.rlike(r"\d"), F.substring(digits, i % 256 + 1, F.lit(1)))
            for letters, consonants, _, _ in SCRIPTS.values():
                new = new.when(c.rlike(letters), F.substring(F.translate(stream, _HEX, consonants), i % 256 + 1, F.lit(1)))
            return new.otherwise(c)

        return F.array_join(F.transform(F.split(text, ""), other), "")

    def name() -> Column:
        made = None
        for letters, _, syllables, (female, male, neither) in SCRIPTS.values():
            parts = [F.get(F.lit(syllables.split()), _nibble(digest, k)) for k in range(1, 9)]
            ending = F.when(gender == "female", female).when(gender == "male", male).otherwise(neither)
            own = F.initcap(F.concat(*parts[:3], F.when(attempt > 0, F.concat(*parts[3:])).otherwise(""), ending))
            made = F.when(plain.rlike(letters), own) if made is None else made.when(plain.rlike(letters), own)
        return made

    card = F.concat(F.substring(plain, 1, 1), F.substring(replaced(plain), F.lit(2), F.length(plain) - 2))
    card = F.concat(card, F.pmod(_check_sum(plain) - _check_sum(F.concat(card, F.lit("0"))), F.lit(10)).cast("string"))
    local, host = F.substring_index(plain, "@", 1), F.substring_index(plain, "@", -1)
    octet = [(_nibble(digest, 2 * k + 1) * 16 + _nibble(digest, 2 * k + 2)).cast("string") for k in range(4)]
    hex_only = plain.rlike("^[0-9a-fA-F]+$")
    coded = F.substring(stream, F.lit(1), F.length(plain))
    return (F.when(kind == "name", name()).when(kind == "card", card)
            .when(kind == "ip", F.concat_ws(".", *octet))
            .when((kind == "token") & hex_only, F.when(plain.rlike("[A-F]"), F.upper(coded)).otherwise(coded))
            .when(kind == "token", F.concat(F.regexp_extract(plain, "^(AKIA|ghp_|sk-)", 1),
                                            F.upper(replaced(F.regexp_replace(plain, "^(AKIA|ghp_|sk-)", "")))))
            .when(kind == "email", F.concat(replaced(local), F.lit("@"), replaced(F.substring_index(host, ".", 1)),
                                            F.lit(".example.org")))
            .otherwise(replaced(plain)))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """(kind, plain, made) for each distinct entity, no two alike and none a real one.

    Of entities with one surrogate the first keeps it, and the others draw
    again.  Only colliding entities go through further rounds.
    """
    known = stored(entities.groupBy("kind", "plain").agg(F.max("gender").alias("gender")))
    real = known.select("kind", F.col("plain").alias("low"))
    # Entities take few bytes but long to compute, so they are spread by number.
    settled, open_ = None, known.repartition(shuffle_partitions(known), "plain")
    for attempt in range(_ROUNDS):
        made = open_.withColumn("made", surrogate(F.col("kind"), F.col("plain"), F.col("gender"), F.lit(attempt), key))
        made = made.withColumn("low", F.lower("made"))
        taken = real if settled is None else real.unionAll(settled.select("kind", "low"))
        first = made.groupBy("kind", "low").agg(F.min("plain").alias("first"))
        free = first.join(taken, ["kind", "low"], "left_anti")
        made = stored(made.join(free, ["kind", "low"], "left"))
        won = made.where(F.col("first") == F.col("plain")).drop("first")
        settled = won if settled is None else settled.unionAll(won)
        open_ = made.where(F.col("first").isNull() | (F.col("first") != F.col("plain"))).select("kind", "plain", "gender")
        if open_.isEmpty():
            return settled.select("kind", "plain", "made")
    raise ValueError(f"entities still collide after {_ROUNDS} draws; their type has too few surrogates")


def laid_out(kind: Column, value: Column, made: Column) -> Column:
    """The surrogate in the layout of the entity it replaces."""
    filled = F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.rlike(r"\d"), F.substring(made, F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), r"\D", "")), F.lit(1)))
        .otherwise(c)), "")
    shaped = F.when((F.upper(value) == value) & (F.lower(value) != value), F.upper(made)).otherwise(made)
    return (F.when(kind.isin("name", "email"), shaped).when(kind.isin("ip", "token"), made).otherwise(filled))


def with_surrogates(df: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``df`` with every entity in ``text_column`` replaced, and ``n_entities`` added.

    ``key`` is secret: who has it can tell which surrogate belongs to a guessed
    entity.  Null and empty texts stay as they are, with no entities.  Repeated
    rows get the same text.  Each word of a name counts as an entity.  A column
    named ``n_entities`` is replaced.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    df = df.drop("n_entities")
    text = F.col(text_column)
    row = F.xxhash64(id_column, text_column)
    found = df.where(may_hold_entities(text)).select(row.alias("_row"), text.alias("text"), name_words(text).alias("words"))
    found = stored(found.select("_row", "words", F.regexp_extract_all("text", _pattern(F.col("words")), F.lit(0)).alias("found"))
                   .where(F.size("found") > 0))
    each = found.select("_row", "words", F.posexplode("found").alias("place", "value"))
    kind = entity_type(F.col("value"))
    gender = F.array_max(F.filter("words", lambda w: F.lower(w["word"]) == F.lower("value"))["gender"])
    each = stored(each.select("_row", "place", "value", kind.alias("kind"), canonical(kind, F.col("value")).alias("plain"),
                              F.when(kind == "name", gender).alias("gender")).distinct())
    made = each.join(surrogate_table(each, key), ["kind", "plain"]).select(
        "_row", F.struct("place", laid_out(F.col("kind"), F.col("value"), F.col("made")).alias("made")).alias("e"))
    made = made.groupBy("_row").agg(F.array_sort(F.collect_list("e")).alias("_made"))
    key_, made_ = free_name(df, "_row"), free_name(df, "_made")
    pieces = F.transform(F.split(text, _pattern(name_words(text)), -1), lambda piece, k: F.concat(
        piece, F.coalesce(F.get(F.col(f"{made_}.made"), k), F.lit(""))))
    new = F.when(F.col(made_).isNull(), text).otherwise(F.array_join(pieces, ""))
    joined = df.withColumn(key_, row).join(made.toDF(key_, made_), key_, "left")
    return joined.select(*[new.alias(c) if c == text_column else F.col(f"`{c}`") for c in df.columns],
                         F.coalesce(F.size(made_), F.lit(0)).alias("n_entities"))


def document_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced, by the key in ``spark.touchline.surrogateKey``."""
    key = spark.conf.get("spark.touchline.surrogateKey", "")
    return with_surrogates(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), key)
