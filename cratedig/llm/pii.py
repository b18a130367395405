"""Personal data replaced by surrogates that read like the original.

E-mail addresses, phone, card, IP, account and social security numbers,
credentials and names are found by pattern. Every distinct value gets one
surrogate, drawn by a secret key, of the same kind and shape: digits stay
digits, letters letters, a valid card number stays valid, a given name keeps its
gender and script. The same value therefore reads the same wherever it occurs,
a number also when it is written with other separators. A name that a text holds
in full is replaced in the whole text, also where one of its words stands alone.
A draw that another value already has, or that is itself a value in the texts,
is repeated, so different values stay different. Built-in functions only.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.session import stage

#: Given names by script and gender.
GIVEN_NAMES = {
    "latin female": "Alice Amelia Ana Anna Beatriz Camila Carla Charlotte Clara Emily Emma Fernanda Giulia Hannah Helena Isabella Julia "
                    "Juliana Laura Lucia Maria Marie Olivia Paula Sarah Sofia Sophie Valentina",
    "latin male": "Alexander Andreas Antonio Bruno Carlos Daniel David Diego Eduardo Felipe Gabriel Hans Henry Jack James Jean Joao John "
                  "Lucas Luis Marco Martin Michael Oliver Paul Pedro Peter Thomas",
    "cyrillic female": "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    "cyrillic male": "Александр Алексей Андрей Виктор Дмитрий Иван Михаил Николай Сергей Юрий",
}
_TITLES = "Mr|Mrs|Ms|Herr|Frau|Monsieur|Madame|Señor|Señora|Senhor|Senhora"
_NAMES = "|".join(" ".join(GIVEN_NAMES.values()).split())
_SURNAME = r"\p{Lu}[\p{Ll}]+(?:-\p{Lu}\p{Ll}+)?"
_SECRET = r"(?i:token|password|passwd|secret|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?"

#: Phone numbers without a country code: an area code in brackets, three groups as in North America, or a leading 0 and 9 to 12 digits that are no date.
_NATIONAL = (r"\((?:0\d{1,4}|\d{2,3})\)[ -]?\d{3,5}[ .-]?\d{3,4}(?![ .-]?\d)"
             r"|(?<!\d[ .-])(?:(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![ .-]?\d)"
             r"|(?!\d\d[ /-]\d\d[ /-](?:19|20)\d\d(?!\d))(?=0(?:[ /-]?\d){8,11}(?![ /-]?\d))0\d{1,4}(?:[ /-]\d{2,8})+)")

#: A word that may be part of a name.
_CAPITALISED = rf"(?<![\p{{L}}\p{{N}}]){_SURNAME}(?![\p{{L}}\p{{N}}])"

#: Country calling codes: one, two or three digits long.
_COUNTRY = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"

#: From this attempt on, surrogates grow, as a value with few letters and digits has few of its own length.
_GROW_AT = 8

#: What counts as personal data, in order of preference where two could begin at one place.
PATTERNS = {
    "secret": _SECRET + r"(?=[_/+.-]*+[A-Za-z0-9])[A-Za-z0-9_/+.-]{8,}",  # a line to fill in is no credential
    "email": r"[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
    "phone": r"\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,3}(?!\d)|" + _NATIONAL,
    "card": r"(?<!\d)\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "name": rf"(?=\p{{Lu}})(?:(?:{_TITLES})\.? (?:(?:{_NAMES}) )?|(?:{_NAMES}) ){_SURNAME}\b",
}


#: Nothing begins inside a word, which spares most characters of a text the list of patterns.
ANY = r"(?<![A-Za-z0-9])(?:" + "|".join(PATTERNS.values()) + ")"
#: Every match has one of these: a digit, an at or equals sign or colon, or two capitalised words in a row. Quick to look for.
_HINTS = ("[0-9@=:]", r"\p{Lu}\p{Ll}+\.? \p{Lu}")


def _units(found: Column) -> Column:
    """The parts of a found string: a credential apart from its label, the
    words of a name apart; a phone or card number without its separators;
    anything else is one part."""
    label = F.regexp_extract(found, f"^{_SECRET}", 0)
    name = found.rlike(f"^(?:{PATTERNS['name']})$")
    return (F.when(label != "", F.array(label, F.substr(found, F.length(label) + 1)))
            .when(name, F.split(found, r"(?<=[ .])|(?=[ .])"))
            .when(_number(found), F.array(F.regexp_replace(found, "[^0-9+]", "")))
            .otherwise(F.array(found)))


def _number(found: Column) -> Column:
    """Whether a found string is a phone or card number, however written."""
    return found.rlike(f"^(?:{PATTERNS['phone']}|{PATTERNS['card']})$")


def _written_like(found: Column, digits: Column) -> Column:
    """New digits in the places of the digits of a found string; more of them stand at its end."""
    gaps = F.split(found, "[0-9]", -1)
    plain = F.split(F.regexp_replace(digits, "[^0-9]", ""), "")
    return F.array_join(F.zip_with(gaps, plain, lambda gap, digit: F.concat(F.coalesce(gap, F.lit("")), F.coalesce(digit, F.lit("")))), "")


def _draws(value: Column, key: str, attempt: int) -> Column:
    """64 keyed numbers from 0 to 255 for a value."""
    digest = F.sha2(F.concat_ws("\n", F.lit(key), F.lit(str(attempt)), value), 512)
    return F.transform(F.sequence(F.lit(1), F.lit(127), F.lit(2)), lambda i: F.conv(F.substr(digest, i, F.lit(2)), 16, 10).cast("int"))


def _scramble(text: Column, draws: Column) -> Column:
    """Each digit and Latin letter replaced by another of its kind; hexadecimal
    text stays hexadecimal."""
    hexadecimal = text.rlike("^[0-9a-f]+$") & text.rlike("[a-f]")

    def other(char: Column, i: Column) -> Column:
        draw = F.element_at(draws, i % 64 + 1) + F.floor(i / 64).cast("int")
        return (F.when(hexadecimal, F.lower(F.hex((draw % 16).cast("bigint"))))
                .when(char.rlike("[0-9]"), (draw % 10).cast("string"))
                .when(char.rlike("[a-z]"), F.char(97 + draw % 26))
                .when(char.rlike("[A-Z]"), F.char(65 + draw % 26))
                .otherwise(char))

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _luhn(digits: Column) -> Column:
    """Luhn sum of a digit string modulo 10."""
    def value(char: Column, i: Column) -> Column:
        doubled = char.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + b) % 10


def _surrogate(value: Column, draws: Column, attempt: int) -> Column:
    """One draw of a replacement for a value (not a given name). Late attempts
    add digits to values of any length."""
    scrambled = _scramble(value, draws)
    kept = F.regexp_extract(value, rf"^(?:\+(?:{_COUNTRY})|0(?=\d{{8,11}}$)|[A-Z]{{2}}(?=\d\d)|\d(?=\d{{15}}$))", 0)  # country, trunk 0 or card issuer
    shaped = F.concat(kept, F.substr(scrambled, F.length(kept) + 1))
    plain = F.regexp_replace(shaped, "[^0-9]", "")
    check = (10 - _luhn(F.concat(F.left(plain, F.lit(15)), F.lit("0")))) % 10
    card = value.rlike(f"^(?:{PATTERNS['card']})$")
    valid = card & (_luhn(F.regexp_replace(value, "[^0-9]", "")) == 0)
    octets = F.array_join(F.transform(F.slice(draws, 1, 4), lambda d: (d % 254 + 1).cast("string")), ".")
    more = F.array_join(F.transform(F.slice(draws, 33, 2 * max(0, attempt - _GROW_AT + 1)), lambda d: (d % 10).cast("string")), "")
    mail = F.concat(F.substring_index(scrambled, "@", 1), F.lit("@mail"), F.element_at(draws, 64).cast("string"), more, F.lit(".example.net"))
    syllables = lambda letters, vowels: F.initcap(F.array_join(F.transform(
        F.slice(draws, 1, 4 + attempt), lambda d: F.concat(F.substr(F.lit(letters), d % len(letters) + 1, F.lit(1)),
                                                           F.substr(F.lit(vowels), F.floor(d / 16).cast("int") % len(vowels) + 1, F.lit(1)))), ""))
    return (F.when(value.contains("@"), mail)
            .when(value.rlike(f"^(?:{PATTERNS['ip']})$"), octets)
            .when(valid, F.concat(F.left(shaped, F.length(shaped) - 1), check.cast("string")))
            .when(value.rlike(r"^\p{Lu}\p{Ll}+(-\p{Lu}\p{Ll}+)?$"),
                  F.when(value.rlike(r"\p{IsCyrillic}"), syllables("бвгдзклмнпрст", "аеиоу")).otherwise(syllables("bdfgklmnprstvz", "aeiou")))
            .otherwise(F.concat(shaped, more)))


def _given_names(key: str) -> dict[str, str]:
    """A keyed exchange of given names within each script and gender."""
    exchange = {}
    for names in map(str.split, GIVEN_NAMES.values()):
        order = random.Random(f"{key}\n{names[0]}").sample(names, len(names))
        exchange |= dict(zip(order, order[1:] + order[:1]))
    return exchange


def draw_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(unit, surrogate) for distinct strings `unit`; no surrogate occurs twice
    or equals a unit."""
    given = F.create_map(*(F.lit(x) for pair in _given_names(key).items() for x in pair))
    fixed = F.coalesce(F.element_at(given, F.col("unit")), F.when(
        F.col("unit").rlike(rf"^(?:{_SECRET}|{_TITLES}|[ .])$"), F.col("unit")))
    values = stage(values.select("unit", fixed.alias("surrogate")))
    spread = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    done, waiting, attempt = values.where("surrogate is not null"), values.where("surrogate is null").select("unit"), 0
    while True:
        # A draw costs far more than its bytes suggest, so the values are spread by number; a generator keeps the digest from being repeated.
        drawn = waiting.repartition(spread, "unit").select("unit", F.inline(F.array(F.struct(_draws(F.col("unit"), key, attempt).alias("draws")))))
        drawn = stage(drawn.select("unit", _surrogate(F.col("unit"), F.col("draws"), attempt).alias("surrogate")))
        free = drawn.join(values.select(F.col("unit").alias("surrogate")), "surrogate", "left_anti")
        free = free.join(done.select("surrogate"), "surrogate", "left_anti") if attempt else free
        first = stage(free.groupBy("surrogate").agg(F.min("unit").alias("unit")).select("unit", "surrogate"))
        done = done.unionByName(first)
        waiting = stage(waiting.join(first, "unit", "left_anti"))
        if waiting.isEmpty():
            return done
        attempt += 1


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """`docs` with personal data in `text` replaced, and the number of places
    found by pattern in a column `n_replaced`.

    Texts without any, null and empty texts stay as they are, with 0 places.
    Repeated rows and ids get equal results. A surrogate depends on the value and
    the key, and where two values draw the same one, on the other values of the
    table too. A column `n_replaced` is replaced."""
    docs = docs.drop("n_replaced")
    private = F.coalesce((F.col(text).rlike(_HINTS[0]) | F.col(text).rlike(_HINTS[1])) & F.col(text).rlike(ANY), F.lit(False))
    clean = docs.where(~private).withColumn("n_replaced", F.lit(0))
    touched = docs.where(private).withColumn("_text_key", F.md5(F.col(text)))
    places = touched.select("_text_key", F.posexplode(F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0))).alias("place", "found")).distinct()
    units = stage(places.select("_text_key", "place", "found", F.posexplode(_units(F.col("found"))).alias("part", "unit")))
    surrogates = stage(draw_surrogates(units.select("unit").distinct(), key))
    known = units.join(surrogates, "unit").withColumn("surrogate", F.when(
        _number(F.col("found")), _written_like(F.col("found"), F.col("surrogate"))).otherwise(F.col("surrogate")))
    whole = lambda *order: F.sort_array(F.collect_list(F.struct(*order, "surrogate"))).alias("s")
    mapped = known.groupBy("_text_key", "place").agg(whole("part"))
    mapped = mapped.select("_text_key", "place", F.array_join("s.surrogate", "").alias("surrogate"))
    mapped = mapped.groupBy("_text_key").agg(whole("place")).select("_text_key", F.col("s.surrogate").alias("_new"))
    part_of_name = F.col("found").rlike(f"^(?:{PATTERNS['name']})$") & F.col("unit").rlike(f"^{_SURNAME}$") & (F.col("unit") != F.col("surrogate"))
    names = known.where(part_of_name).groupBy("_text_key").agg(F.map_from_entries(F.collect_set(F.struct("unit", "surrogate"))).alias("_names"))

    def alone(piece: Column) -> Column:
        """A piece of text between two places, with the names that stand alone in it replaced."""
        words = F.transform(F.regexp_extract_all(piece, F.lit(_CAPITALISED), F.lit(0)), lambda w: F.coalesce(F.try_element_at("_names", w), w))
        return F.array_join(F.zip_with(F.split(piece, _CAPITALISED, -1), words, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")

    between = F.split(F.col(text), ANY, -1)
    between = F.when(F.col("_names").isNull(), between).otherwise(F.transform(between, alone))
    rebuilt = F.array_join(F.zip_with(between, "_new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = touched.join(mapped, "_text_key").join(names, "_text_key", "left").withColumn(text, rebuilt).withColumn("n_replaced", F.size("_new"))
    return clean.unionByName(changed.select(clean.columns))


def surrogate_documents(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """All documents with personal data replaced. Give a secret `key` where the
    result is published."""
    done = replace_personal_data(spark.read.parquet(f"{folder}/documents.parquet"), key)
    return done.withColumn("n_chars", F.length("text").cast("bigint"))
