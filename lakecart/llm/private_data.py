"""Replaces personal data by surrogates of the same kind, with built-in functions only.

E-mail addresses, IP addresses, card, phone and account numbers, and names after a
form of address, an introduction or a letter's closing are found by patterns. Where a
text has such a name, its words are replaced wherever else they stand in it. Each distinct entity gets one surrogate,
drawn from a keyed hash, so it is the same in all documents and can't be undone
without the key. Surrogates keep what a reader or model may rely on: the layout of
numbers and their check digit, letter case, and a name's script and gender.
A surrogate that another entity has, or that is itself an entity of the corpus, is
drawn again, so different entities stay different.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.llm.texts import row_key
from lakecart.session import checkpoint_dir

#: Forms of address in English, German, French, Spanish and Russian, by gender.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа"],
    "m": ["Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "господин"],
    "any": ["Dr", "Prof", "Professor", "Doctor", "Doktor", "Docteur", "доктор", "профессор"],
}
#: What else comes before a name: introductions, and closings of letters.
INTRODUCTIONS = [
    "my name is", "mein Name ist", "ich heiße", "je m'appelle", "je m’appelle", "mon nom est", "me llamo",
    "mi nombre es", "меня зовут",
]
CLOSINGS = [
    "regards", "best wishes", "sincerely", "yours truly", "mit freundlichen Grüßen", "viele Grüße", "cordialement",
    "saludos", "atentamente", "с уважением",
]
#: Capitalised words that may follow a name or closing but belong to none.
NOT_NAMES = (
    "The This That And But For He She It We You They His Her Our My In On At To From With Is Was If As When Your "
    "Der Die Das Und Aber Er Sie Es Wir Ihr Ich Im In Am Ihre Le La Les Et Mais Il Elle Ils Nous Vous Je Un Une "
    "El Los Las Y Pero Ella Nosotros En Una Он Она Они Мы Вы Это Но На Не"
)
#: Syllables that surrogate names are made of, by script.
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ha jo ka ke la le li lo ma me mi mo na ne no ra re ri",
    "cyrillic": "ба бе бо ва ве во га да де до жа за зо ка ко ла ле ли ло ма ме ми мо на не но ра ри",
}
#: Endings of surrogate names by script, for female, male and other first names and surnames.
ENDINGS = {
    "latin f": "na lia rina sa",
    "latin m": "n rd lan s",
    "latin surname": "ner son mont ley",
    "latin any": "ri li mi ni",
    "cyrillic any": "ри ли ми ни",
    "cyrillic f": "на лия рина са",
    "cyrillic m": "н р лан с",
    "cyrillic surname": "нер сон мен лей",
}
TITLE = "(?:" + "|".join(title for titles in TITLES.values() for title in titles) + r")\.?"


def _either_case(phrases: list[str]) -> str:
    """A pattern of the phrases, which may begin with a capital."""
    return "|".join(f"[{phrase[0].upper()}{phrase[0]}]{phrase[1:]}" for phrase in phrases)


#: What a name follows; titles may stand in a row.
CUE = (
    rf"(?:(?:{_either_case(INTRODUCTIONS)}) (?:{TITLE} )*|(?:{_either_case(CLOSINGS)})(?:,\s{{1,4}}|\s*\n\s{{0,3}})(?:{TITLE} )*"
    rf"|(?:{TITLE} )+)"
)
#: A name's word, without the ending of a possessive.
NAME = (
    rf"(?!(?:{NOT_NAMES.replace(' ', '|')})(?!\p{{L}}))"
    r"\p{Lu}(?=\p{L}|['’-]\p{L}{2})\p{L}*+(?:['’-]\p{L}{2,}+)*+"
)
MENTION = rf"(?<!\p{{L}}){NAME}"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Characters of international account numbers by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
#: Other countries' numbers, and those of another length, end in a group of 1 to 4 characters.
IBAN = "|".join(
    [rf"(?:{codes.replace(' ', '|')})\d{{2}}(?: ?[A-Z0-9]){{{n - 4}}}(?!\w)" for n, codes in IBAN_LENGTHS.items()]
    + [r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: \d{1,3}|[A-Z0-9]{1,3})?"]
)
#: Patterns by kind of entity; where several fit, the first counts.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": rf"(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?!\w|\.\d)",
    "card": r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?!\w|[.-]\d)",
    # After a plus any grouping of 8 to 15 digits; North American numbers have 11.
    "phone": r"(?<!\w)\+(?:1(?:[ ./-]?\(?\d\)?){10}|\d(?:[ ./-]?\(?\d\)?){7,14})(?!\w)"
    r"|(?<![\w.])(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}(?!\w|[.-]\d)",
    "account": rf"(?<!\w)(?:{IBAN}|\d{{3}}-\d{{2}}-\d{{4}})(?!\w)",
    "name": rf"(?<!\p{{L}}){CUE}{NAME}(?: {NAME}){{0,2}}",
}
ENTITY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
#: A text without any of these holds no entity. It is much quicker to look for.
HINT = rf"@|\d\W{{0,3}}\d\W{{0,3}}\d|\d\.\d|{CUE}\p{{Lu}}"


def _kind(found: Column) -> Column:
    """The first kind whose pattern fits the whole entity."""
    kind = F.lit("name")
    for name, pattern in reversed(list(PATTERNS.items())[:-1]):
        kind = F.when(found.rlike(rf"\A(?:{pattern})\z"), name).otherwise(kind)
    return kind


def _words(found: Column) -> Column:
    """The words of a name without what it follows."""
    return F.split(F.regexp_replace(found, f"^{CUE}", ""), " ")


def _parts(found: Column, kind: Column) -> Column:
    """What gets surrogates of its own: (kind, core), with one core for all spellings.

    That is the entity itself, or each word of a name.
    """
    script = F.when(found.rlike(r"\p{IsCyrillic}{2}"), "cyrillic ").otherwise("latin ")
    gender = F.lit("any")
    for name in ("m", "f"):
        gender = F.when(F.regexp_extract(found, f"^{CUE}", 0).rlike(rf"(?<!\p{{L}})(?:{'|'.join(TITLES[name])})[. ]"), name).otherwise(gender)
    words = _words(found)
    names = F.transform(
        words,
        lambda word, at: F.struct(
            F.concat(script, F.when(at == F.size(words) - 1, "surname").otherwise(gender)).alias("kind"),
            F.lower(word).alias("core"),
        ),
    )
    core = (
        F.when(kind == "email", F.lower(found))
        .when(kind.isin("card", "phone"), F.regexp_replace(found, r"\D", ""))
        .otherwise(F.replace(found, F.lit(" ")))
    )
    return F.when(kind == "name", names).otherwise(F.array(F.struct(kind.alias("kind"), core.alias("core"))))


def _check_sum(digits: Column) -> Column:
    """A card number's check sum: every second digit from the right counts double, less nines."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, at: F.when(
            at % 2 == 1, digit.cast("int") * 2 - F.when(digit.cast("int") > 4, 9).otherwise(0)
        ).otherwise(digit.cast("int")),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, value: total + value)


def _draw(secret: str) -> Column:
    """A surrogate for the row's ``kind`` and ``core`` in its ``attempt``."""
    kind, core = F.col("kind"), F.col("core")
    seed = F.concat_ws("\x1f", F.lit(secret), kind, core, F.col("attempt").cast("string"))
    noise = F.sha2(seed, 512)

    def number(at: Column) -> Column:
        """A number below 65,536 for each place."""
        return F.conv(F.substr(noise, (at * 4) % 125 + 1, F.lit(4)), 16, 10).cast("int")

    def pick(choices: str, at: Column) -> Column:
        options = choices.split(" ")
        return F.get(F.array(*map(F.lit, options)), number(at) % len(options))

    def syllable(script: str):
        return lambda at: pick(SYLLABLES[script], at)

    def alike(text: Column) -> Column:
        """Other digits for digits, other ASCII letters for letters; the rest stays."""
        changed = F.transform(
            F.split(text, ""),
            lambda c, at: F.when(c.rlike("[0-9]"), (number(at) % 10).cast("string"))
            .when(c.rlike("[a-z]"), F.char(number(at) % 26 + 97))
            .when(c.rlike("[A-Z]"), F.char(number(at) % 26 + 65))
            .otherwise(c),
        )
        return F.array_join(changed, "")

    def keep_start(n: int) -> Column:
        return F.concat(F.substr(core, F.lit(1), F.lit(n)), F.substr(alike(core), F.lit(n + 1)))

    top_domain = F.regexp_extract(core, r"\.[a-z]+\z", 0)
    octets = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda at: (number(at) % 254 + 1).cast("string"))
    # The last digit brings the check sum to the original's, so valid numbers stay valid.
    head = F.substr(alike(core), F.lit(1), F.length(core) - 1)
    gap = _check_sum(core) - _check_sum(F.concat(head, F.lit("0")))
    surrogate = (
        F.when(kind == "email", F.concat(alike(F.regexp_replace(core, r"\.[a-z]+\z", "")), top_domain))
        .when(kind == "ip", F.array_join(octets, "."))
        .when(kind == "card", F.concat(head, F.pmod(gap, F.lit(10)).cast("string")))
        .when(kind == "phone", keep_start(1))
        .when(kind == "account", F.when(core.rlike("^[A-Z]"), keep_start(2)).otherwise(alike(core)))
    )
    # Two syllables and an ending, and in each further attempt one syllable more.
    places = F.sequence(F.lit(1), F.least(F.col("attempt") + 2, F.lit(30)))
    for name, endings in ENDINGS.items():
        script = name.split(" ")[0]
        stem = F.array_join(F.transform(places, syllable(script)), "")
        surrogate = surrogate.when(kind == name, F.concat(stem, pick(endings, F.lit(0))))
    return surrogate


def _name_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Give every distinct (kind, core) a surrogate of its own: (kind, core, surrogate).

    An entity draws again while its surrogate belongs to an entity that drew it in
    an earlier attempt (or, in the same, has a smaller core), or is an entity itself.
    """
    drawn = entities.withColumn("attempt", F.lit(0))
    while True:
        drawn = drawn.withColumn("surrogate", _draw(secret)).checkpoint()
        owners = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "core")).alias("owner"))
        real = drawn.select("kind", F.col("core").alias("surrogate"), F.lit(True).alias("real"))
        judged = drawn.join(owners, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        clash = (F.col("owner.core") != F.col("core")) | F.col("real").isNotNull()
        again = judged.select("kind", "core", (F.col("attempt") + clash.cast("int")).alias("attempt"), clash.alias("clash")).checkpoint()
        if not again.where("clash").count():
            return drawn.select("kind", "core", "surrogate")
        drawn = again.drop("clash")


def _lay_out(surrogate: Column, found: Column, places: str) -> Column:
    """Put a surrogate's characters where the found text has characters of the pattern."""
    gaps = F.split(found, places)
    letters = F.concat(F.split(surrogate, ""), F.array(F.lit("")))
    return F.array_join(F.zip_with(gaps, letters, lambda gap, c: F.concat(gap, F.coalesce(c, F.lit("")))), "")


def _like(new: Column, old: Column) -> Column:
    """A name's surrogate in capitals if the name is."""
    return F.when(F.upper(old) == old, F.upper(new)).otherwise(F.initcap(new))


def _spell(found: Column, kind: Column, surrogates: Column) -> Column:
    """Write an entity's surrogates the way the entity was written."""
    only = F.get(surrogates, F.lit(0))
    names = F.zip_with(surrogates, _words(found), _like)
    return (
        F.when(kind == "email", F.when(F.upper(found) == found, F.upper(only)).otherwise(only))
        .when(kind == "ip", only)
        .when(kind.isin("card", "phone"), _lay_out(only, found, r"\d"))
        .when(kind == "account", _lay_out(only, found, "[^ ]"))
        .otherwise(F.concat(F.regexp_extract(found, f"^{CUE}", 0), F.array_join(names, " ")))
    )


def _share_first_names(parts: DataFrame) -> DataFrame:
    """Give first names of unknown gender the gender that the same name has elsewhere."""
    script = F.substring_index("kind", " ", 1)
    known = parts.where(F.col("kind").rlike(" [fm]$")).groupBy(F.concat(script, F.lit(" any")).alias("kind"), "core")
    known = known.agg(F.min("kind").alias("known"))
    return parts.join(known, ["kind", "core"], "left").withColumn("kind", F.coalesce("known", "kind")).drop("known")


def _replace_mentions(text: Column, names: Column) -> Column:
    """Replace a text's capitalised words that the map ``names`` has, as a struct (text, n)."""
    words = F.regexp_extract_all(text, F.lit(MENTION), F.lit(0))
    new = F.transform(words, lambda word: _like(F.try_element_at(names, F.lower(word)), word))
    whole = F.zip_with(words, new, lambda old, new: F.coalesce(new, old))
    joined = F.zip_with(F.split(text, MENTION), whole, lambda gap, word: F.concat(gap, F.coalesce(word, F.lit(""))))
    return F.struct(F.array_join(joined, "").alias("text"), F.size(F.array_compact(new)).alias("n"))


def surrogate_key(spark: SparkSession) -> str:
    """The key in the session's setting ``spark.lakecart.surrogateKey``, or a new random one if it is unset.

    Whoever knows the key can test guesses against the surrogates, so keep it secret.
    Runs with the same key give the same surrogates.
    """
    return spark.conf.get("spark.lakecart.surrogateKey", None) or secrets.token_hex(32)


def replace_private_data(
    docs: DataFrame, secret: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Replace the personal data in each whole text; all rows and columns stay.

    Adds ``n_replaced`` (bigint; an existing column of this name is replaced), the
    number of entities replaced in the text. ``secret`` keys the surrogates: with
    another one they all differ. Other text stays as it is, NULL texts stay NULL.
    Repeated rows get the same text.
    """
    checkpoint_dir(docs.sparkSession)
    key = row_key(id_column, text_column)
    text = F.col(text_column)
    hinted = docs.where(text.rlike(HINT)).select(key.alias("key"), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)).alias("found"))
    found = hinted.where(F.size("found") > 0).dropDuplicates(["key"]).checkpoint()
    spots = found.select("key", F.posexplode("found").alias("at", "found")).withColumn("kind", _kind(F.col("found")))
    parts = spots.select(
        "key", "at", "found", F.col("kind").alias("as"), F.posexplode(_parts(F.col("found"), F.col("kind"))).alias("part", "p")
    ).select("key", "at", "found", "as", "part", "p.*")
    parts = _share_first_names(parts).checkpoint()
    surrogates = _name_surrogates(parts.select("kind", "core").distinct(), secret)
    matched = parts.join(surrogates, ["kind", "core"])
    names = matched.where(F.col("as") == "name").groupBy("key", "core").agg(F.min("surrogate").alias("surrogate"))
    names = names.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("core", "surrogate"))).alias("names"))
    spelt = (
        matched.groupBy("key", "at", "found", "as")
        .agg(F.array_sort(F.collect_list(F.struct("part", "surrogate"))).alias("new"))
        .select("key", "at", _spell(F.col("found"), F.col("as"), F.col("new.surrogate")).alias("new"))
        .groupBy("key")
        .agg(F.array_sort(F.collect_list(F.struct("at", "new"))).alias("new"))
        .select("key", F.col("new.new").alias("new"))
        .join(names, "key", "left")
    )
    rows = docs.select(key.alias("key"), F.struct("*").alias("doc")).join(spelt, "key", "left")
    between = F.transform(
        F.split(F.col("doc")[text_column], ENTITY),
        lambda gap: F.when(F.col("names").isNull(), F.struct(gap.alias("text"), F.lit(0).alias("n"))).otherwise(
            _replace_mentions(gap, F.col("names"))
        ),
    )
    # A lambda's argument holds the gaps, so they are made once for both results.
    made = F.transform(
        F.array(between),
        lambda gaps: F.struct(
            F.array_join(F.zip_with(gaps["text"], "new", lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "").alias("text"),
            (F.size("new") + F.aggregate(gaps["n"], F.lit(0), lambda total, n: total + n)).alias("n"),
        ),
    )
    same = F.struct(F.col("doc")[text_column].alias("text"), F.lit(0).alias("n"))
    result = rows.select("doc.*", F.when(F.col("new").isNull(), same).otherwise(F.get(made, F.lit(0))).alias("_new"))
    return result.withColumns(
        {text_column: F.col("_new.text"), "n_replaced": F.greatest("_new.n", F.lit(0)).cast("long")}
    ).drop("_new")
