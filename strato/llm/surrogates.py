"""Replacing personal data by surrogates of the same kind.

E-mail addresses, phone, card and social security numbers, IP addresses, secret tokens and names
behind a title are found by pattern, and such a name also where the same text has it alone.
Names that a text never gives a title, street addresses, other identity numbers and local phone numbers in groups other
than 3-3-4 digits are not recognised.  Each distinct value gets a replacement drawn from a keyed hash: digits stay digits, letters keep their case, names keep script and gender.
The same value has the same surrogate in every document; two values never share
one, given names and surnames included, and no surrogate is a value that really occurs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strato.plans.workspace import shared_folder

FEMALE_TITLES = "Mrs|Ms|Miss|Madam|Frau|Señora|Sra|Madame|Mme|Mademoiselle|Signora|Госпожа|Κυρία"
MALE_TITLES = "Mr|Sir|Herr|Señor|Sr|Monsieur|Signor|Господин|Κύριος"
TITLES = f"{FEMALE_TITLES}|{MALE_TITLES}|Doctor|Doktor|Dra|Dr|Professor|Profesora|Profesor|Professeur|Prof|Доктор|Профессор|Δρ"
#: The titles before a name, as in "Frau Dr. Weber".
LEAD = rf"(?:(?:{TITLES})\.? )++"
#: Without a final 's, so that a name is the same in every case.
NAME = r"\p{Lu}(?=[\p{L}'’-])\p{L}*+(?:['’-](?![sS](?!\p{L}))\p{L}++){0,4}"
SECRET_LABELS = "key|token|secret|password|passwd|pwd|passphrase|credentials?"
ALONE = rf"(?<!\p{{L}}){NAME}"
#: What is replaced, the longest kinds first.  Each match starts where no longer one could have begun.
PATTERN = "|".join(
    (
        r"(?<![\p{L}\p{N}])[0-9a-fA-F]{32,}+(?![\p{L}\p{N}])",
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
        r"(?<![\p{N}.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\p{N}]|\.[0-9])",
        r"(?<![\p{L}\p{N}])[0-9](?:[ -]?[0-9]){12,18}(?![\p{L}\p{N}])",
        r"(?<![\p{L}\p{N}-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{L}\p{N}-])",
        r"(?<![\p{L}\p{N}+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-][0-9]{4}(?![\p{L}\p{N}])",
        r"(?<![\p{L}\p{N}+.,])(?:\+|00)[1-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![\p{L}\p{N}])",
        # A labelled value with a digit in it; the short look back comes first, as it fails soonest.
        rf"(?<=[:=]\s{{0,3}}[\"']?)(?<=(?i:{SECRET_LABELS})[\"']?\s{{0,3}}[:=]\s{{0,3}}[\"']?)"
        r"(?=[A-Za-z_+/=.~-]*+[0-9])[A-Za-z0-9_+/=.~-]{7,}(?<=[A-Za-z0-9_+/=~-])",
        rf"(?<![\p{{L}}]){LEAD}{NAME}(?: {NAME})?",
    )
)
#: What every match but an e-mail address must hold, quick to look for: most texts need no closer search.
TITLE_LETTERS = "".join(sorted({t[0] for t in TITLES.split("|")}))
HINTS = (
    r"[0-9][0-9 .()-]{6}",
    r"[0-9a-fA-F]{32}",
    r"[:=]\s{0,3}[\"']?[A-Za-z0-9_+/=.~-]{7}",
    rf"(?=[{TITLE_LETTERS}])(?:{TITLES})\.? \p{{Lu}}",
)
#: Sixteen syllables for each script that names are made in.
SYLLABLES = {
    "latin": "ba be do du fa ka le lo ma mi na no ra ro sa ti".split(),
    "cyrillic": "ба бе до ду фа ка ле ло ма ми на но ра ро са ти".split(),
    "greek": "βα βε δο δυ φα κα λε λο μα μι να νο ρα ρο σα τι".split(),
}


def holds_personal_data(text: Column) -> Column:
    """Whether anything in ``text`` is to be replaced; false for null."""
    likely = text.contains("@")
    for hint in HINTS:
        likely = likely | text.rlike(hint)
    return F.coalesce(likely & text.rlike(PATTERN), F.lit(False))


def _parts(match: Column) -> Column:
    """What of a match is replaced as a unit, each led by its kind: a name's words one by one, else all of it."""
    names = F.split(F.regexp_replace(match, f"^{LEAD}", ""), " ")
    # Titles like Dr. leave the gender open.
    gender = F.when(match.rlike(rf"^(?:{FEMALE_TITLES})\b"), F.lit("f:")).when(match.rlike(rf"^(?:{MALE_TITLES})\b"), F.lit("m:")).otherwise(F.lit("g:"))
    given = F.when(F.size(names) > 1, F.array(F.concat(gender, names[0]), F.concat(F.lit("s:"), names[1])))
    whole = F.when(match.contains("@"), F.lit("e:")).when(match.rlike(r"^[0-9a-fA-F]{32,}$"), F.lit("t:")).when(
        match.rlike(r"^(?:[0-9]{1,3}\.){3}[0-9]{1,3}$"), F.lit("i:")
    ).otherwise(F.lit("n:"))
    return F.when(match.rlike(f"^{LEAD}"), F.coalesce(given, F.array(F.concat(F.lit("s:"), names[0])))).otherwise(F.array(F.concat(whole, match)))


def _with_gender(part: Column, others: Column) -> Column:
    """A given name of open gender takes the one that another title in the text gives it, else that of its ending."""
    name = F.substring(part, 3, 1 << 30)
    male, female = F.concat(F.lit("m:"), name), F.concat(F.lit("f:"), name)
    ending = F.when(name.rlike("[aаαη]$"), female).otherwise(male)
    open_one = F.when(F.array_contains(others, male), male).when(F.array_contains(others, female), female).otherwise(ending)
    return F.when(F.substring(part, 1, 2) == "g:", open_one).otherwise(part)


def _draw(part: Column, attempt: Column, key: str) -> Column:
    """The surrogate of a part at some attempt."""
    kind, value = F.substring(part, 1, 1), F.expr("substring(part, 3)")
    digest = F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), part), 512)

    def number(i: Column, below: int) -> Column:
        at = F.pmod(i * 3, F.lit(123)) + 1
        return F.pmod(F.conv(F.substr(digest, at, F.lit(5)), 16, 10).cast("long"), F.lit(below)).cast("int")

    chars = F.split(value, "")
    letter = lambda i, first: F.char(number(i, 26) + first)
    same_form = lambda c, i: (
        F.when(c.rlike("[0-9]"), number(i, 10).cast("string"))
        .when(c.rlike(r"\p{Lu}"), letter(i, 65))
        .when(c.rlike(r"\p{L}"), letter(i, 97))
        .otherwise(c)
    )
    # The country code of a phone number and the last label of a domain tell the format and stay.
    head = F.when(kind == "n", F.regexp_extract(value, r"^\+[0-9]{1,3}", 0)).otherwise(F.lit(""))
    tail = F.when(kind == "e", F.regexp_extract(value, r"\.[^.]+$", 0)).otherwise(F.lit(""))
    last = F.size(chars) - F.length(tail)
    formed = F.array_join(
        F.transform(chars, lambda c, i: F.when((i < F.length(head)) | (i >= last), c).otherwise(same_form(c, i))), ""
    )
    # Short values have few surrogates of their own form; later attempts are longer, so there is always a free one.
    more = F.when(attempt >= 4, F.sequence(F.lit(4), attempt)).otherwise(F.array().cast("array<int>"))
    letters = F.array_join(F.transform(more, lambda i: letter(i + 30, 97)), "")
    digits = F.array_join(F.transform(more, lambda i: number(i + 30, 10).cast("string")), "")
    formed = F.when(kind == "e", F.concat(letters, formed)).otherwise(F.concat(formed, digits))
    token = F.array_join(
        F.transform(chars, lambda c, i: F.when(c.rlike("[A-F]"), F.hex(number(i, 16))).otherwise(F.lower(F.hex(number(i, 16))))), ""
    )
    address = F.array_join(F.transform(F.concat(F.sequence(F.lit(0), F.lit(3)), more), lambda i: (number(i, 254) + 1).cast("string")), ".")
    script = lambda name: F.array(*[F.lit(s) for s in SYLLABLES[name]])
    syllables = F.when(value.rlike(r"\p{IsCyrillic}"), script("cyrillic")).when(value.rlike(r"\p{IsGreek}"), script("greek")).otherwise(script("latin"))
    # Later attempts are longer, so there is always a free name.
    count = F.lit(2) + attempt + F.when(kind == "s", 1).otherwise(0)
    stem = F.array_join(F.transform(F.sequence(F.lit(1), count), lambda i: F.element_at(syllables, number(i, 16) + 1)), "")
    ends = {"latin": ("na", "n"), "cyrillic": ("на", "н"), "greek": ("να", "ς")}
    of_script = lambda k: F.when(value.rlike(r"\p{IsCyrillic}"), ends["cyrillic"][k]).when(value.rlike(r"\p{IsGreek}"), ends["greek"][k]).otherwise(ends["latin"][k])
    name = F.initcap(F.concat(stem, F.when(kind == "f", of_script(0)).when(kind == "m", of_script(1)).otherwise(F.lit(""))))
    return (
        F.when(kind.isin("f", "m", "s"), F.when(F.upper(value) == value, F.upper(name)).otherwise(name))
        .when(kind == "t", token)
        .when(kind == "i", address)
        .otherwise(formed)
    )


def assign_surrogates(parts: DataFrame, key: str) -> DataFrame:
    """A ``surrogate`` for each distinct ``part``: distinct among names or within its kind, and none of the real values.

    Where two parts draw the same surrogate the smaller keeps it and the other draws again,
    until no conflict is left.
    """
    shared_folder(parts.sparkSession)
    # Given names and surnames are one kind here.
    kind = F.translate(F.substring("part", 1, 1), "fms", "ppp")
    real = parts.select("part").distinct().checkpoint()
    pending, done, attempt = real, None, 0
    while not pending.isEmpty():
        drawn = pending.withColumn("surrogate", _draw(F.col("part"), F.lit(attempt), key)).withColumn("drawn", F.concat(kind, F.lit(":"), "surrogate"))
        free = drawn.join(real.select(F.concat(kind, F.substring("part", 2, 1 << 30)).alias("drawn")), "drawn", "left_anti")
        if done is not None:
            free = free.join(done.select("drawn"), "drawn", "left_anti")
        won = free.groupBy("drawn").agg(F.min(F.struct("part", "surrogate")).alias("w")).select("w.part", "w.surrogate", "drawn")
        done = (won if done is None else done.unionByName(won)).checkpoint()
        pending = pending.join(done, "part", "left_anti").checkpoint()
        attempt += 1
    return done.select("part", "surrogate") if done is not None else real.withColumn("surrogate", F.col("part"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; other columns and clean texts are unchanged.

    ``key`` decides the surrogates: who has it can repeat them, nobody else can.  Null texts
    stay null, and repeated rows are replaced alike.
    """
    row = F.struct(*docs.columns).alias("_row")
    clean = docs.filter(~holds_personal_data(F.col("text")))
    matches = F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))
    found = docs.filter(holds_personal_data(F.col("text"))).select(row, "text", matches.alias("_matches"))
    found = found.withColumn("_all", F.array_distinct(F.flatten(F.transform("_matches", _parts))))
    found = found.withColumn("_parts", F.array_sort(F.array_distinct(F.transform("_all", lambda p: _with_gender(p, F.col("_all"))))))
    # Texts with the same values share one lookup table, and none holds more than a text's own values.
    sets = found.select("_parts").distinct().checkpoint()
    each = sets.select("_parts", F.explode("_parts").alias("part"))
    drawn = each.join(assign_surrogates(each, key), "part")
    tables = drawn.groupBy("_parts").agg(F.map_from_entries(F.collect_list(F.struct("part", "surrogate"))).alias("_table"))
    looked_up = found.join(tables, "_parts")

    def replaced(match: Column) -> Column:
        new = F.array_join(F.transform(_parts(match), lambda p: F.element_at("_table", _with_gender(p, F.col("_parts")))), " ")
        return F.concat(F.regexp_extract(match, f"^{LEAD}", 0), new)

    # Names that stand alone get the surrogate they have behind a title, unless the text also has them as common words.
    known = F.filter("_parts", lambda p: F.substring(p, 1, 1).isin("f", "m", "s"))
    spaced = F.concat(F.lit(" "), F.col("text"), F.lit(" "))
    values = F.transform(known, lambda p: F.substring(p, 3, 1 << 30))
    names = F.filter(values, lambda n: ~F.contains(spaced, F.concat(F.lit(" "), F.lower(n), F.lit(" "))))
    looked_up = looked_up.withColumn("_names", names)

    def alone(word: Column) -> Column:
        found = [F.try_element_at("_table", F.concat(F.lit(kind), word)) for kind in ("s:", "f:", "m:")]
        return F.when(F.array_contains("_names", word), F.coalesce(*found, word)).otherwise(word)

    def mentions_replaced(part: Column) -> Column:
        words = F.transform(F.regexp_extract_all(part, F.lit(ALONE), F.lit(0)), alone)
        rest = F.split(part, ALONE, -1)
        whole = F.array_join(F.zip_with(rest, F.concat(words, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
        return F.when(F.exists("_names", lambda n: F.contains(part, n)), whole).otherwise(part)

    between = F.transform(F.split("text", PATTERN, -1), mentions_replaced)
    surrogates = F.concat(F.transform("_matches", replaced), F.array(F.lit("")))
    text = F.array_join(F.zip_with(between, surrogates, lambda a, b: F.concat(a, b)), "")
    return clean.unionByName(looked_up.select(*[text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns]))
