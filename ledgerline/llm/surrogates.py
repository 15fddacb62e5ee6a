"""Replacing personal data by surrogates of the same kind.

Entities are found by patterns. Each different entity gets one surrogate for the whole
corpus, drawn from a keyed hash: a phone number becomes another phone number, in
whatever format it was written, a card number keeps a valid check digit, a name keeps
gender and script. Whoever lacks the key can't repeat the draw. A surrogate that another
entity already has, or that is itself somebody's data, is drawn again, so different
entities stay different and texts that share one still do.

Everything is SQL functions: texts are read where they lie, and only the entities and
their places are shuffled.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import saved, small_side

MEN = {"Latin": ["Mr", "Sir", "Lord", "Herr", "Monsieur", "Señor"], "Cyrillic": ["Господин", "г-н"]}
WOMEN = {"Latin": ["Mrs", "Ms", "Miss", "Madam", "Lady", "Frau", "Mme", "Mlle", "Madame", "Señora"], "Cyrillic": ["Госпожа", "г-жа"]}
EITHER = {"Latin": ["Dr", "Prof", "Professor", "Doctor"], "Cyrillic": ["Доктор", "Профессор"]}
# First names by script and gender, and the parts that surnames are put together from: a
# start, as many middle syllables as the number of names needs, and an end.
FIRST_NAMES = {
    ("Latin", "m"): ["Adam", "Bruno", "Daniel", "Emil", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Simon", "Thomas", "Victor"],
    ("Latin", "f"): ["Alice", "Clara", "Diana", "Emma", "Helena", "Irene", "Julia", "Laura", "Maria", "Nora", "Sara", "Vera"],
    ("Latin", "e"): ["Alex", "Andrea", "Charlie", "Dominique", "Jules", "Kim", "Luca", "Noel", "Robin", "Sascha"],
    ("Cyrillic", "e"): ["Валя", "Женя", "Паша", "Саша", "Шура"],
    ("Cyrillic", "m"): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Павел"],
    ("Cyrillic", "f"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Ольга"],
}
SURNAME_PARTS = {
    "Latin": (["Al", "Bar", "Cor", "Dal", "Fen", "Gar", "Hol", "Kel", "Lan", "Mar", "Nor", "Per", "Ros", "Sal", "Tor", "Wil"], ["ba", "de", "go", "li", "me", "no", "ra", "so", "ti", "ve"], ["berg", "dale", "ford", "lin", "mann", "ner", "ris", "son", "ton", "well"]),
    "Cyrillic": (["Бар", "Вол", "Гор", "Дан", "Зор", "Кар", "Лес", "Мор", "Сол", "Тар"], ["ба", "ве", "го", "ди", "ла", "ме", "но", "ри", "са", "то"], ["бин", "вин", "дин", "ков", "лин", "нин", "ров", "сов"]),
}

# Card numbers in their usual groups: fours, with up to three more digits, or 4-6-5 and 4-6-4.
_USUAL_CARD = r"(?:(?:[3-6]\d|2[2-7])\d\d(?:[ -]?\d{4}){3}(?:[ -]?\d{1,3}(?![ -]?\d))?|3\d{3}[ -]?\d{6}[ -]?\d{4,5})(?!\d)"
CARD_LENGTHS = [16, 15, 14, 13, 19, 18, 17]  # the commonest first

# A word of a name, such as Smith-Jones, McDonald or O'Brien, and a surname with the small words before it.
_NAME = r"\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{L}[\p{L}\p{M}]*+)*+"
_SURNAME = rf"(?:(?:van|von|der|den|de|del|della|di|da|du|la|le|ten|ter|bin|ibn|al) )*+{_NAME}"
_TITLES = "|".join(t for titles in (MEN, WOMEN, EITHER) for script in titles.values() for t in script)
PATTERNS = {
    "person": rf"(?<![\p{{L}}\p{{N}}])(?:{_TITLES})\.? (?:(?:{_NAME}|\p{{Lu}}\.) (?=\p{{Lu}}|(?:v|d|l|t|bin|ibn|al)\p{{Ll}}* )){{0,2}}{_SURNAME}",
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "secret": r"(?<![\p{L}\p{N}])(?:[Pp]assword|PASSWORD|passwd|[Tt]oken|TOKEN|[Ss]ecret|SECRET|[Aa]pi[_-]?[Kk]ey|API_KEY)[\"']?\s{0,3}[=:]\s{0,3}[\"']?[\p{L}\p{N}+/_.=-]{7,}[\p{L}\p{N}+/_=-]",
    "access_key": r"(?<![\p{L}\p{N}])A[KS]IA[0-9A-Z]{16}(?![\p{L}\p{N}])",
    "address": r"(?<![\p{L}\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?[\p{L}\p{N}])",
    "address6": r"(?<![\p{L}\p{N}:])(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}|(?:[0-9a-fA-F]{1,4}:){2,6}(?::[0-9a-fA-F]{1,4}){1,5})(?![\p{L}\p{N}:])",
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "social_security": r"(?<![\p{L}\p{N}-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\p{L}\p{N}-])",
    "phone": r"(?<![\p{L}\p{N}+])(?:0\d{2,4} \d{3,4} \d{3,4}(?! ?\d)|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)",
    # Other digits before a card number in its usual groups don't run into it.
    "card": rf"(?<![\p{{L}}\p{{N}}])(?:{_USUAL_CARD}|\d(?:(?![ -]{_USUAL_CARD})[ -]?\d){{12,18}}(?!\d))",
}
PATTERN = "|".join(PATTERNS.values())
CHECKED = 32  # characters of an entity that have a digit of the hash of their own


def _digits(text) -> F.Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits) -> F.Column:
    """The sum that is a multiple of 10 for a valid card number."""
    value = lambda c, i: c.try_cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: value(c, i) - F.when(value(c, i) > 9, 9).otherwise(0))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b)


def _remainder(account) -> F.Column:
    """An international account number's remainder by 97, which is 1 for a valid one. Letters count as 10 to 35."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    add = lambda a, c: F.when(c.rlike("[A-Z]"), a * 100 + F.ascii(c) - 55).when(c.rlike("[0-9]"), a * 10 + c.try_cast("int")).otherwise(a) % 97
    return F.aggregate(F.split(turned, ""), F.lit(0), add)


def _card(found) -> F.Column:
    """The digits of the card number that ``found`` begins with, null if there is none.

    An expiry date or check code may follow, so every length that ends with a group of digits is tried.
    """
    begun = (_digits(F.regexp_extract(found, rf"^\d(?:[ -]?\d){{{n - 1}}}(?!\d)", 0)) for n in CARD_LENGTHS)
    return F.get(F.filter(F.array(*begun), lambda c: (c != "") & (_luhn(c) % 10 == 0)), F.lit(0))


def _kind(found) -> F.Column:
    out = F.lit("card")
    for kind in reversed(list(PATTERNS)[:-1]):
        out = F.when(found.rlike(f"^(?:{PATTERNS[kind]})$"), kind).otherwise(out)
    return out


def _value(kind, found) -> F.Column:
    """What has to be replaced of an entity, in one form however it was written; null for what is no valid card or account number."""
    return (
        F.when(kind == "phone", _digits(found))
        .when(kind == "card", _card(found))
        .when(kind == "account", F.when(_remainder(_compact(found)) == 1, _compact(found)))
        .when(kind == "email", F.lower(found))
        .when(kind == "secret", F.regexp_extract(found, r"[=:]\s*[\"']?(.*)$", 1))
        .when(kind == "person", F.concat(_gender(found), F.lit(" "), _surname(found)))
        .otherwise(found)
    )


def _compact(found) -> F.Column:
    return F.replace(found, F.lit(" "), F.lit(""))


def _surname(found) -> F.Column:
    return F.regexp_extract(found, rf"(?<= )({_SURNAME})$", 1)


def _full_name(kind, found) -> F.Column:
    """Gender, first names and surname of a person written with first names, whatever the title; else null."""
    words = F.split(found, " ")
    return F.when((kind == "person") & (F.size(words) > 1 + F.size(F.split(_surname(found), " "))), F.concat_ws(" ", _gender(found), F.slice(words, F.lit(2), F.size(words))))


def _gender(found) -> F.Column:
    """m, f, or e for titles that either may have."""
    titled = lambda titles: found.rlike(f"^(?:{'|'.join(t for script in titles.values() for t in script)})[. ]")
    return F.when(titled(WOMEN), "f").when(titled(EITHER), "e").otherwise("m")


def _redrawn(text, seed) -> F.Column:
    """``text`` with every digit and letter replaced by one of the same sort, by the hash of ``seed``. Zeros stay."""
    stream = F.concat(F.sha2(F.concat(seed, F.lit("a")), 256), F.sha2(F.concat(seed, F.lit("b")), 256))
    drawn = lambda i: F.conv(F.substring(stream, 4 * (i % CHECKED) + 1, 4), 16, 10).try_cast("int")
    letter = lambda i, first: F.char((F.lit(ord(first)) + drawn(i) % 26).cast("long"))
    hexadecimal = text.rlike("^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$")
    each = F.transform(
        F.split(text, ""),
        lambda c, i: F.when(hexadecimal, F.substring(stream, i % 128 + 1, 1))
        .when(c.rlike("[1-9]"), (drawn(i) % 9 + 1).cast("string"))
        .when(c.rlike(r"\p{Ll}"), letter(i, "a"))
        .when(c.rlike(r"\p{Lu}"), letter(i, "A"))
        .otherwise(c),
    )
    return F.array_join(each, "")


def _pick(options: list[str], seed, part: str) -> F.Column:
    at = F.conv(F.substring(F.sha2(F.concat(seed, F.lit(part)), 256), 1, 8), 16, 10).cast("long") % len(options)
    return F.element_at(F.array(*map(F.lit, options)), (at + 1).cast("int"))


def _first_name(value, seed, parts: int) -> F.Column:
    """A first name of ``parts`` parts for the gender and script of ``value``."""
    out = F.lit("")
    for (script, gender), names in FIRST_NAMES.items():
        wanted = (value.rlike(r"\p{IsCyrillic}") == (script == "Cyrillic")) & (F.substring(value, 1, 1) == gender)
        out = F.when(wanted, F.concat_ws("-", *(_pick(names, seed, f"first{i}") for i in range(parts)))).otherwise(out)
    return out


def draw(kind, value, key: str, attempt: int, syllables: int = 1) -> F.Column:
    """A surrogate for ``value``, another one for each attempt. Surnames have so many middle ``syllables``.

    That of a full name has a new first name before the old surname, so that first
    names differ among those who share a surname. Names grow with the attempts.
    """
    seed = F.concat(F.lit(f"{key}|{attempt}|"), kind, F.lit("|"), value)
    local, domain = F.split_part(value, F.lit("@"), F.lit(1)), F.split_part(value, F.lit("@"), F.lit(2))
    host = F.regexp_extract(domain, r"^(.*)\.[^.]*$", 1)
    top = F.regexp_extract(domain, r"\.[^.]*$", 0)
    octets = F.transform(
        F.split(value, r"\."),
        lambda o, i: (F.pmod(F.xxhash64(F.sha2(seed, 256), i), F.when(F.length(o) == 1, 9).when(F.length(o) == 2, 90).otherwise(156)) + F.pow(F.lit(10), F.length(o) - 1)).cast("int").cast("string"),
    )
    body = _redrawn(F.substring(value, F.lit(1), F.length(value) - 1), seed)
    check = F.pmod(-_luhn(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
    account = _redrawn(F.substring(value, F.lit(5), F.length(value)), seed)
    account_check = F.lpad((98 - _remainder(F.concat(F.substring(value, 1, 2), F.lit("00"), account))).cast("string"), 2, "0")
    hextets = F.transform(F.split(value, ":"), lambda h, i: F.substring(F.sha2(F.concat(seed, i.cast("string")), 256), F.lit(1), F.length(h)))
    surname = {
        script: F.concat(_pick(start, seed, "start"), *(_pick(middle, seed, f"middle{i}") for i in range(syllables + attempt // 4)), _pick(end, seed, "end"))
        for script, (start, middle, end) in SURNAME_PARTS.items()
    }
    drawn = (
        F.when(kind == "email", F.concat(_redrawn(local, seed), F.lit("@"), _redrawn(host, F.concat(F.lit(key), host)), top))
        .when(kind == "address", F.array_join(octets, "."))
        .when(kind == "address6", F.array_join(hextets, ":"))
        .when(kind == "card", F.concat(body, check))
        .when(kind == "account", F.concat(F.substring(value, 1, 2), account_check, account))
        .when(kind == "access_key", F.concat(F.substring(value, 1, 4), _redrawn(F.substring(value, F.lit(5), F.length(value)), seed)))
        .when(kind == "person", F.concat(F.substring(value, 1, 2), F.when(value.rlike(r"\p{IsCyrillic}"), surname["Cyrillic"]).otherwise(surname["Latin"])))
        .when(kind == "full_name", F.concat_ws(" ", F.substring(value, 1, 1), _first_name(value, seed, 1 + attempt // 2), F.element_at(F.split(value, " "), -1)))
        .otherwise(_redrawn(value, seed))
    )
    # Where a format has run out of values, being different matters more than the format.
    return F.when(kind.isin("person", "full_name"), drawn).otherwise(F.concat(drawn, F.lit(str(attempt)))) if attempt > 8 else drawn


def assign(entities: DataFrame, key: str) -> DataFrame:
    """``surrogate`` for every (``kind``, ``value``): all different, and none the value of another entity."""
    done, waiting = None, saved(entities)
    # At least four times as many surnames as needed, of the 80 * 10 ** syllables in the script that has fewer.
    syllables = max(1, math.ceil(math.log10(max(1, waiting.where("kind = 'person'").count()) / 20)))
    real = waiting.select("kind", F.col("value").alias("surrogate"))
    for attempt in count():
        tried = waiting.withColumn("surrogate", draw(F.col("kind"), F.col("value"), key, attempt, syllables))
        free = tried.join(real, ["kind", "surrogate"], "left_anti")
        if done is not None:
            free = free.join(done, ["kind", "surrogate"], "left_anti")
        won = saved(free.groupBy("kind", "surrogate").agg(F.min("value").alias("value")).select("kind", "value", "surrogate"))
        done = won if done is None else saved(done.union(won))
        waiting = saved(waiting.join(won, ["kind", "value"], "left_anti"))
        if waiting.isEmpty():
            return done


def _written(kind, found, value, surrogate, full_surrogate) -> F.Column:
    """The surrogate in the form in which the entity was written."""
    # Digits after a card number stay.
    nth = lambda i: F.length(_digits(F.substring(found, F.lit(1), i + 1)))
    number = F.transform(
        F.split(found, ""),
        lambda c, i: F.when(c.rlike("[0-9]") & (nth(i) <= F.length(value)), F.substring(surrogate, nth(i), F.lit(1))).otherwise(c),
    )
    words = F.split(found, " ")
    first = F.regexp_extract(full_surrogate, "^. (.*) [^ ]*$", 1)
    spaced = F.transform(
        F.split(found, ""), lambda c, i: F.when(c == " ", c).otherwise(F.substring(surrogate, F.length(_compact(F.substring(found, F.lit(1), i + 1))), F.lit(1)))
    )
    name = F.concat_ws(" ", words[0], first, F.substring(surrogate, F.lit(3), F.length(surrogate)))
    return (
        F.when(kind.isin("phone", "card"), F.array_join(number, ""))
        .when(kind == "account", F.array_join(spaced, ""))
        .when(kind == "person", name)
        .when(kind == "secret", F.concat(F.substring(found, F.lit(1), F.length(found) - F.length(value)), surrogate))
        .when((kind == "email") & (found == F.upper(found)), F.upper(surrogate))
        .otherwise(surrogate)
    )


def _mentions(text, names) -> F.Column:
    """``text`` with the surnames in ``names`` replaced where they stand alone."""
    alone = lambda surname: F.concat(F.lit(r"(?<![\p{L}\p{N}'’-])"), surname, F.lit(r"(?![\p{L}\p{N}-])"))
    return F.aggregate(names, text, lambda t, name: F.regexp_replace(t, alone(name["old"]), name["new"]))


def replace_entities(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with surrogates in their texts, and ``n_replaced``.

    Card and account numbers are only replaced if their check digits are right. People are
    found by their titles; where a text names them again by surname alone, that is replaced,
    too, without being counted. Texts without an
    entity, null and empty ones stay as they are, with ``n_replaced`` 0. The same key
    gives the same surrogates for the same corpus; equal texts stay equal, so repeated
    rows do, too. Other columns pass unchanged.
    """
    text = F.col(text_col).cast("string")
    found = F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))
    hits = docs.select(F.md5(text).alias("print"), found.alias("found")).where(F.size("found") > 0)
    # Copies of a text are looked at once.
    hits = saved(hits.groupBy("print").agg(F.first("found").alias("found")))
    places = hits.select("print", F.posexplode("found").alias("at", "found")).withColumn("kind", _kind(F.col("found")))
    places = saved(places.withColumn("value", _value(F.col("kind"), F.col("found"))))
    places = places.withColumn("full", _full_name(F.col("kind"), F.col("found")))
    entities = places.select("kind", "value").union(places.select(F.lit("full_name"), "full")).where("value IS NOT NULL")
    known = assign(entities.distinct(), key)
    full_names = known.where("kind = 'full_name'").select(F.col("value").alias("full"), F.col("surrogate").alias("full_surrogate"))
    new = F.when(F.col("surrogate").isNull(), F.col("found")).otherwise(_written(F.col("kind"), F.col("found"), F.col("value"), F.col("surrogate"), F.col("full_surrogate")))
    person = F.when((F.col("kind") == "person") & F.col("surrogate").isNotNull(), F.struct(_surname(F.col("found")).alias("old"), F.expr("substring(surrogate, 3)").alias("new")))
    rewritten = (
        places.join(small_side(known, 500_000), ["kind", "value"], "left")
        .join(small_side(full_names, 500_000), "full", "left")
        .groupBy("print").agg(F.sort_array(F.collect_list(F.struct("at", new.alias("new")))).alias("_new"), F.count("surrogate").alias("n_replaced"), F.sort_array(F.collect_set(person)).alias("_names"))
    )
    rewritten = saved(rewritten.select(F.col("print").alias("_print"), F.col("_new.new").alias("_new"), "_names", "n_replaced"))
    between = F.transform(F.split(text, PATTERN, -1), lambda part: F.when(F.size("_names") > 0, _mentions(part, F.col("_names"))).otherwise(part))
    whole = F.array_join(F.flatten(F.zip_with(between, F.col("_new"), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    others = [c for c in docs.columns if c != "n_replaced"]
    joined = docs.select(*others).join(small_side(rewritten, 300_000), F.md5(text) == F.col("_print"), "left")
    return joined.select(
        *(F.when(F.col("_new").isNull(), text).otherwise(whole).alias(c) if c == text_col else F.col(c) for c in others),
        F.coalesce("n_replaced", F.lit(0)).cast("long").alias("n_replaced"),
    )
