"""Replacing personal data in text by keyed surrogates of the same type and format.

E-mail addresses, phone numbers, payment cards, national ids, IP addresses and
names after a form of address are found by pattern.  Each is replaced by a
value drawn from a keyed hash of its normal form, so one person's number gets
the same surrogate everywhere, however it is punctuated.  Formats stay: digits
for digits, letters of the same script and case, valid card check digits, and
names that suit the form of address.  First names and surnames are drawn apart,
so a person keeps the surname with or without first name and form of address;
a document's plain repeats of such a name are replaced too.  A check over all values of the corpus
makes sure that no surrogate stands for two values or is itself a real one;
values that clash are drawn again.  Everything is built from Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moatline.llm.texts import read_table, stored

MALE = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "господин", "г-н")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra", "госпожа", "г-жа")
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])"
             r"|(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])",
    "name": rf"(?<!\p{{L}})(?:{'|'.join(MALE + FEMALE)})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}
#: All patterns in one; a look at the next character spares most places the slower tests.
NUMBERS = "|".join(PATTERNS[k] for k in ("ip", "national_id", "phone", "card"))
ANY = f"(?=[0-9+(])(?:{NUMBERS})|(?=[{''.join(sorted({t[0] for t in MALE + FEMALE}))}])(?:{PATTERNS['name']})|{PATTERNS['email']}"

#: First names by gender and script, and the parts of surnames by script.
FIRST_NAMES = {
    ("male", "latin"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Leo"],
    ("female", "latin"): ["Alma", "Clara", "Dora", "Emma", "Julia", "Laura", "Nina", "Vera"],
    ("male", "cyrillic"): ["Антон", "Борис", "Иван", "Олег", "Павел", "Роман", "Семён", "Юрий"],
    ("female", "cyrillic"): ["Анна", "Вера", "Дарья", "Елена", "Мария", "Нина", "Ольга", "Юлия"],
}
SURNAMES = {
    "latin": (["Al", "Ber", "Cor", "Dal", "Fer", "Gar", "Hol", "Lin", "Mar", "Nor", "Ros", "Win"],
              ["berg", "dan", "feld", "ley", "man", "mont", "son", "ton"]),
    "cyrillic": (["Аки", "Бело", "Воро", "Гри", "Дани", "Зори", "Кири", "Лоба", "Мака", "Ники", "Рома", "Соло"],
                 ["менко", "ненко", "тенко", "дич", "лич", "нич", "вейко", "тенюк"]),
}
LETTERS = {"[a-z]": "abcdefghijklmnopqrstuvwxyz", "[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "[0-9]": "0123456789"}


def kind_of(value: Column) -> Column:
    """Which pattern a found value matches."""
    result = F.lit("name")
    for kind in reversed([k for k in PATTERNS if k != "name"]):
        result = F.when(F.regexp_like(value, F.lit(f"^(?:{PATTERNS[kind]})$")), kind).otherwise(result)
    return result


def is_female(value: Column) -> Column:
    """Whether a name's form of address is a woman's."""
    return F.regexp_replace(F.substring_index(value, " ", 1), r"\.", "").isin(*FEMALE)


def normal_forms(value: Column, kind: Column) -> Column:
    """What all spellings of one value share, for each part that is drawn apart.

    A name has its surname and, with a first name, also gender and full name;
    these are the only forms with spaces.  Other values have one form.
    """
    name = F.lower(F.regexp_replace(value, r"^\S+ ", ""))
    surname = F.substring_index(name, " ", -1)
    full = F.concat(F.when(is_female(value), "female ").otherwise("male "), name)
    return (F.when(kind == "name", F.when(F.contains(name, F.lit(" ")), F.array(surname, full)).otherwise(F.array(surname)))
            .when(kind.isin("phone", "card", "national_id"), F.array(F.regexp_replace(value, "[^0-9+]", "")))
            .otherwise(F.array(F.lower(value))))


def draw(digest: Column, place, count: int) -> Column:
    """A number below ``count`` from the digest; ``place`` tells the draws of one value apart."""
    at = F.pmod(F.lit(place) * 5 if isinstance(place, int) else place * 5, F.lit(123)).cast("int") + 1
    return F.pmod(F.conv(F.substring(digest, at, F.lit(5)), 16, 10).cast("long"), F.lit(count)).cast("int")


def pick(values: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), number + 1)


def same_shape(value: Column, digest: Column) -> Column:
    """Letters and digits drawn anew, each from its own class; other characters stay."""
    def letter(place: Column) -> Column:
        own = F.substring(value, place, F.lit(1))
        result = own
        for pattern, letters in LETTERS.items():
            drawn = F.substring(F.lit(letters), draw(digest, place, len(letters)) + 1, F.lit(1))
            result = F.when(F.regexp_like(own, F.lit(pattern)), drawn).otherwise(result)
        return result
    return F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(F.length(value), F.lit(1))), letter), "")


def refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""
    def letter(place: Column) -> Column:
        order = F.length(F.regexp_replace(F.substring(value, F.lit(1), place), "[^0-9]", ""))
        own = F.substring(value, place, F.lit(1))
        return F.when(F.regexp_like(own, F.lit("[0-9]")), F.substring(digits, order, F.lit(1))).otherwise(own)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), letter), "")


def valid_card(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def new_digits(normal: Column, kind: Column, digest: Column) -> Column:
    """Digits for a number: a phone's country code and a card's first digit and valid check digit stay."""
    digits = F.regexp_replace(normal, "[^0-9]", "")
    drawn = same_shape(digits, digest)
    code = F.when(~normal.startswith("+"), 0).when(F.regexp_like(normal, F.lit(r"^\+[17]")), 1).otherwise(2)
    phone = F.concat(F.substring(digits, F.lit(1), code), (draw(digest, 0, 8) + 2).cast("string"),
                     F.substring(drawn, code + 2, F.length(digits)))
    body = F.concat(F.substring(digits, 1, 1), F.substring(drawn, F.lit(2), F.length(digits) - 2))
    check = F.filter(F.array(*[F.lit(str(d)) for d in range(10)]), lambda d: valid_card(F.concat(body, d)))[0]
    card = F.concat(body, F.when(valid_card(digits), check).otherwise(F.substring(drawn, -1, 1)))
    return F.when(kind == "phone", phone).when(kind == "card", card).otherwise(drawn)


def new_name(value: Column, draws: Column) -> Column:
    """A name of the same script and as many words, after the same form of address.

    ``draws`` has the attempt and digest of the surname and, if there is one,
    of the first name.  Later attempts add parts to either, so names never run out.
    """
    family, given = F.get(draws, F.lit(0)), F.get(draws, F.lit(1))

    def of(script: str) -> Column:
        stems, endings = SURNAMES[script]
        surname = F.array_join(F.transform(F.sequence(F.lit(0), F.floor(family["attempt"] / 2).cast("int")), lambda n: F.concat(
            pick(stems, draw(family["digest"], n * 2 + 3, len(stems))),
            pick(endings, draw(family["digest"], n * 2 + 4, len(endings))))), "-")
        first = F.array_join(F.transform(F.sequence(F.lit(0), given["attempt"]), lambda n: F.when(
            is_female(value), pick(FIRST_NAMES["female", script], draw(given["digest"], n + 1, 8))).otherwise(
            pick(FIRST_NAMES["male", script], draw(given["digest"], n + 1, 8)))), "-")
        return F.when(given.isNotNull(), F.concat(first, F.lit(" "), surname)).otherwise(surname)
    cyrillic = F.regexp_like(F.substring_index(value, " ", -1), F.lit(r"\p{IsCyrillic}"))
    return F.concat(F.substring_index(value, " ", 1), F.lit(" "), F.when(cyrillic, of("cyrillic")).otherwise(of("latin")))


def surrogates(values: Column, key: str, attempt) -> Column:
    """The replacements of an array of found values under a secret key.

    ``attempt(normal)`` says how often a normal form has been drawn before.
    Each step names its result for the next one, so nothing is computed twice.
    """
    named = F.transform(values, lambda v: F.struct(v.alias("value"), kind_of(v).alias("kind")))
    normal = F.transform(named, lambda s: F.struct(
        s["value"].alias("value"), s["kind"].alias("kind"), normal_forms(s["value"], s["kind"]).alias("normal")))
    digested = F.transform(normal, lambda s: F.struct(
        s["value"].alias("value"), s["kind"].alias("kind"), s["normal"][0].alias("normal"),
        F.transform(s["normal"], lambda n: F.struct(attempt(n).alias("attempt"), F.sha2(
            F.concat_ws("|", F.lit(key), s["kind"], n, attempt(n).cast("string")), 512).alias("digest"))).alias("draws")))

    def replace(s: Column) -> Column:
        value, kind, digest = s["value"], s["kind"], s["draws"][0]["digest"]
        domain = F.substring_index(F.substring_index(value, "@", -1), ".", 1)
        address = F.concat(same_shape(F.substring_index(value, "@", 1), digest), F.lit("@"),
                           F.translate(same_shape(domain, F.reverse(digest)), "-", "x"),
                           F.lit(".example."), pick(["com", "net", "org"], draw(digest, 2, 3)))
        ip = F.concat_ws(".", *[(draw(digest, n, 223) + 1).cast("string") for n in range(4)])
        return (F.when(kind == "email", address).when(kind == "ip", ip)
                .when(kind == "name", new_name(value, s["draws"]))
                .otherwise(refill(value, new_digits(s["normal"], kind, digest))))
    return F.transform(digested, replace)


def clashing_values(found: DataFrame, key: str) -> DataFrame:
    """``normal`` and ``attempt`` of the values whose first surrogate clashed.

    ``found`` has each distinct ``value`` of the corpus.  A surrogate clashes
    when it is a real value, or when another value got it in fewer attempts
    (of equal attempts the lower value keeps it).  First names only need to
    differ among people of one surname.
    """
    kind = kind_of(F.col("value"))
    values = stored(found.select("value", F.explode(normal_forms(F.col("value"), kind)).alias("normal"))
                    .groupBy("normal").agg(F.min("value").alias("value")).withColumn("attempt", F.lit(0)), "found-values")
    real = values.select(F.col("normal").alias("drawn"))
    while True:
        drawn = surrogates(F.array("value"), key, lambda _: F.col("attempt"))[0]
        first = F.concat_ws(" ", F.substring_index("normal", " ", 1), F.lower(F.get(F.split("_s", " "), F.lit(1))),
                            F.substring_index("normal", " ", -1))
        tried = values.withColumn("_s", drawn).withColumn("drawn", F.when(F.contains("normal", F.lit(" ")), first).otherwise(
            normal_forms(F.col("_s"), kind_of(F.col("_s")))[0])).drop("_s")
        tried = stored(tried, "surrogates")
        owners = tried.groupBy("drawn").agg(F.min(F.struct("attempt", "normal")).alias("owner"), F.count(F.lit(1)).alias("n"))
        shared = owners.where("n > 1").select("drawn", F.col("owner.normal").alias("keeper"))
        taken = owners.join(real, "drawn", "left_semi").select("drawn", F.lit(None).cast("string").alias("keeper"))
        clashes = stored(shared.unionAll(taken).groupBy("drawn").agg(
            F.when(F.count("keeper") == F.count(F.lit(1)), F.min("keeper")).alias("keeper")), "clashes")
        if clashes.isEmpty():
            return values.where("attempt > 0").select("normal", "attempt")
        again = tried.join(clashes.withColumn("clash", F.lit(True)), "drawn", "left")
        lost = F.col("clash").isNotNull() & ~F.col("keeper").eqNullSafe(F.col("normal"))
        values = again.select("normal", "value", (F.col("attempt") + F.when(lost, 1).otherwise(0)).alias("attempt"))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``doc_id``, the ``text`` with surrogates, and ``n_replaced`` for every document.

    Null texts stay null and empty ones empty.  Documents need distinct ids
    only if a value in them had to be drawn again.
    """
    matches = F.regexp_extract_all("text", F.lit(ANY), 0)
    found = documents.select(F.explode(matches).alias("value")).distinct()
    retries = stored(clashing_values(found, key), "retries")
    # Names found after a form of address are looked for without it in the same document, full names first.
    people = F.filter(F.array_distinct("titled"), lambda v: F.regexp_like(v, F.lit(f"^{PATTERNS['name']}$")))
    names = F.transform("people", lambda v: F.regexp_replace(v, r"^\S+ ", ""))
    plain = F.concat(F.filter(names, lambda v: F.contains(v, F.lit(" "))), F.transform(names, lambda v: F.substring_index(v, " ", -1)))
    pattern = F.when(F.size("plain") > 0, F.concat(F.lit(ANY + r"|(?<!\p{L})(?:"), F.array_join("plain", "|"), F.lit(r")(?!\p{L})"))
                     ).otherwise(F.lit(ANY))
    rows = (documents.select("doc_id", "text", matches.alias("titled")).withColumn("people", people).withColumn("plain", plain)
            .withColumn("pattern", pattern).withColumn("found", F.when(F.size("plain") > 0, F.regexp_extract_all(
                "text", F.col("pattern"), F.lit(0))).otherwise(F.col("titled"))))
    attempt = lambda normal: F.lit(0)
    if not retries.isEmpty():
        held = (documents.select("doc_id", F.explode(F.array_distinct(matches)).alias("value"))
                .select("doc_id", F.explode(normal_forms(F.col("value"), kind_of(F.col("value")))).alias("normal")).join(retries, "normal"))
        by_document = stored(held.groupBy("doc_id").agg(F.map_from_entries(F.collect_set(F.struct("normal", "attempt")))
                                                        .alias("attempts")), "retries-by-document")
        rows = rows.join(by_document, "doc_id", "left")
        attempt = lambda normal: F.coalesce(F.element_at("attempts", normal), F.lit(0))
    # Between the matches stand the pieces of the text that stay.
    rest = F.split("text", F.col("pattern"), -1)
    # A plain name gets the last words of what stands for the name with its form of address.
    whole = F.transform("found", lambda v: F.when(F.array_contains("plain", v), F.get(F.filter(
        "people", lambda p: F.endswith(p, F.concat(F.lit(" "), v))), F.lit(0))).otherwise(v))
    drawn = F.zip_with("found", surrogates(whole, key, attempt), lambda v, s: F.when(~F.array_contains("plain", v), s).when(
        F.contains(v, F.lit(" ")), F.substring_index(s, " ", -2)).otherwise(F.substring_index(s, " ", -1)))
    drawn = F.concat(drawn, F.array(F.lit("")))
    text = F.when(F.size("found") > 0, F.array_join(F.zip_with(rest, drawn, lambda a, b: F.concat(a, b)), "")).otherwise(F.col("text"))
    return rows.select("doc_id", text.alias("text"), F.greatest(F.size("found"), F.lit(0)).cast("long").alias("n_replaced"))


def private_documents(spark: SparkSession, data_dir: str, key: str = "moatline") -> DataFrame:
    """All documents with personal data replaced."""
    return replace_personal_data(read_table(spark, data_dir, "documents"), key)
