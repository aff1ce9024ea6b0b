"""Replaces personal data in texts by surrogates of the same kind.

A surrogate depends on a secret key and on the entity alone, so each mention of an entity gets the
same one.  It keeps the entity's format: letters stay letters of the same script and case, digits stay
digits, and names keep the gender that their title or given name tells.  A name is known by a title or by a
common given name before a surname.  Each of its words is an entity, replaced wherever the same text has it.  Two
entities never share a surrogate, and no surrogate is an entity of the texts: where that would happen, later
entities take their next one.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keymend.llm.batches import fresh_name, read, stored

ATOM = r"[\p{L}\p{N}._%+\-]"
TITLES_HE = (r"Mr\.?", "Mister", "Sir", r"M\.", "Monsieur", "Herrn?", r"Sr\.?", "[Ss]eñor", "[Dd]on", "господин")
TITLES_SHE = (
    *(r"Mrs\.?", r"Ms\.?", "Miss", r"Mme\.?", "Madame", r"Mlle\.?", "Mademoiselle", "Frau", "Fräulein"),
    *(r"Sra\.?", r"Srta\.?", "[Ss]eñora", "[Ss]eñorita", "[Dd]oña", r"Dra\.?", "госпожа"),
)
TITLES_BOTH = (r"Dr\.?", r"Prof\.?", "Professor", "Professeur", "Docteur", "Doctor")
HE, SHE, BOTH = ("|".join(titles) for titles in (TITLES_HE, TITLES_SHE, TITLES_BOTH))
TITLE = f"{HE}|{SHE}|{BOTH}"
#: Words that start a sentence after "M." or "Dr." at the end of another, or a further title.
NOT_NAMES = (
    f"(?!(?:{TITLE}|The|This|That|These|An?|He|She|It|We|You|They|His|Her|Its|Our|Their|In|On|At|And|But|If|When|There|"
    r"Les?|La|Une?|Il|Elle|Ils|Nous|Vous|Et|Der|Die|Das|Ein|Eine|Er|Sie|Es|Wir|Und|El|Los|Las|Una|En|Y)(?![\p{L}'’\-]))"
)
#: A word of a name: it starts with a capital and ends with a small letter.
NAME_WORD = NOT_NAMES + r"\p{Lu}(?:(?:['’\-](?=\p{Lu}))?\p{L})*+(?<=\p{Ll})"
#: The lookahead lists the first letters of titles, so that most places in a text are passed over at once.
TITLED = rf"(?=[DFHMPSdsг])(?<![\p{{L}}.])(?:{TITLE}) (?:(?:{BOTH}) )*{NAME_WORD}(?: {NAME_WORD})?"
#: Common given names of men and of women in English, French, German and Spanish that are no other words.
GIVEN_HE = (
    *("James", "John", "Robert", "Michael", "William", "David", "Richard", "Joseph", "Thomas", "Charles", "Daniel", "Matthew"),
    *("Jean", "Pierre", "Michel", "Philippe", "Nicolas", "Jacques", "François", "Laurent", "Julien", "Antoine", "Louis", "Henri"),
    *("Hans", "Peter", "Wolfgang", "Klaus", "Jürgen", "Stefan", "Andreas", "Matthias", "Johannes", "Lukas", "Felix", "Karl"),
    *("José", "Juan", "Carlos", "Luis", "Miguel", "Javier", "Pedro", "Antonio", "Manuel", "Francisco", "Diego", "Pablo"),
)
GIVEN_SHE = (
    *("Mary", "Anna", "Elizabeth", "Jennifer", "Linda", "Susan", "Sarah", "Jessica", "Emily", "Emma", "Laura", "Julia"),
    *("Marie", "Nathalie", "Isabelle", "Sylvie", "Catherine", "Françoise", "Camille", "Chloé", "Léa", "Sophie", "Élise", "Juliette"),
    *("Ursula", "Monika", "Petra", "Sabine", "Katharina", "Heike", "Greta", "Lena", "Hannah", "Ingrid", "Birgit", "Eva"),
    *("María", "Carmen", "Ana", "Isabel", "Lucía", "Elena", "Marta", "Teresa", "Paula", "Sofía", "Inés", "Raquel"),
)
GIVEN = "|".join((*GIVEN_HE, *GIVEN_SHE))
UNTITLED = rf"(?=\p{{Lu}})(?<![\p{{L}}'’\-])(?:{GIVEN}) {NAME_WORD}"
SECRET_NAME = r"(?:password|passwd|secret|token|api_?key)"
#: What counts as an entity, most specific first.  Every pattern starts at the edge of a word, so that a
#: long word is scanned once.
PATTERNS = {
    "email": rf"(?<!{ATOM}){ATOM}++@[\p{{L}}\p{{N}}\-]++(?:\.[\p{{L}}\p{{N}}\-]++)+",
    # The first lookbehind alone settles nearly all places.
    "secret": rf"(?<=[=: \"'])(?<=[=:] ?[\"']?)(?<=(?i:{SECRET_NAME}) ?[=:] ?[\"']?)[\p{{Alnum}}_/+\-]{{8,}}+",
    "access_key": r"(?<![\p{Alnum}])(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{20,}+|sk-[A-Za-z0-9]{20,}+)",
    "card": r"(?<![\p{Alnum}.\-])[0-9]{4}(?:[0-9]{12}|(?: [0-9]{4}){3}|(?:-[0-9]{4}){3})(?![\p{Alnum}])",
    "iban": r"(?<![\p{Alnum}])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{Alnum}])",
    "ssn": r"(?<![\p{Alnum}\-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{Alnum}\-])",
    "address": r"(?<![\p{Alnum}.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\p{Alnum}]|\.[0-9])",
    "phone": r"(?<![\p{Alnum}+])(?:\+[0-9]{1,3}[ .\-]?)?(?:\([0-9]{2,4}\)|[0-9]{3})[ .\-][0-9]{3}[ .\-][0-9]{4}(?![\p{Alnum}])",
    # + and country code, 8 to 16 digits in all, in groups of any size.
    "international_phone": r"(?<![\p{Alnum}+])\+[0-9](?:[ \u00A0\u202F.\-()/]{0,2}[0-9]){7,15}(?![\p{Alnum}])",
}
#: Entities that start with a digit, a plus or a parenthesis are tried only where one stands.
NUMBERS = ("card", "ssn", "address", "phone", "international_phone")
ANY = "|".join(
    [f"(?:{p})" for kind, p in PATTERNS.items() if kind not in NUMBERS] + ["(?=[0-9+(])(?:" + "|".join(f"(?:{PATTERNS[k]})" for k in NUMBERS) + ")"]
)
#: Letters that letters of each script are exchanged for, in lower case.
ALPHABETS = {"Cyrillic": "абвгдежзиклмнопрстуфхцчшэюя", "Greek": "αβγδεζηθικλμνξοπρστυφχψω", "Latin": "abcdefghijklmnopqrstuvwxyz"}
#: Last letters that mark names of men and of women in each script.
ENDINGS = {"Cyrillic": ("н", "а"), "Greek": ("ς", "α"), "Latin": ("o", "a")}


def same(entity: Column) -> Column:
    """One form for all spellings of an entity that differ in case."""
    return F.lower(entity)


def surrogate(entity: Column, gender: Column, key: str, attempt: Column) -> Column:
    """The surrogate of an entity; further attempts give others.

    ``gender`` is he, she or any for a word of a name, and null for what is no name.
    """
    # Short names have few surrogates of their length, so that later attempts are longer.
    longer = F.when(gender.isNotNull(), F.concat(entity, F.repeat(F.lit("x"), (attempt / 3).cast("int")))).otherwise(entity)
    seed = F.concat_ws("|", F.lit(key), attempt.cast("string"), same(entity))
    given = F.struct(longer.alias("entity"), F.sha2(seed.cast("binary"), 256).alias("digest"), gender.alias("gender"))
    # As an element of an array, the keyed digest is computed once and not for each character.
    return F.transform(F.array(given), lambda g: exchanged(g["entity"], g["digest"], g["gender"]))[0]


def exchanged(entity: Column, digest: Column, gender: Column) -> Column:
    """``entity`` with characters that follow from ``digest``."""
    is_name, is_address = gender.isNotNull(), entity.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$")
    # One number for each character, from 64-bit hashes of the digest.
    number = lambda i, n: F.pmod(F.xxhash64(digest, i), F.lit(n)).cast("int")
    pick = lambda letters, i: F.substring(F.lit(letters), number(i, len(letters)) + 1, F.lit(1))

    hexadecimal = entity.rlike("^[0-9a-fA-F]+$") & ~is_name

    def replace(c: Column, i: Column) -> Column:
        letter = F.when(c.rlike(r"\p{IsCyrillic}"), pick(ALPHABETS["Cyrillic"], i)).when(c.rlike(r"\p{IsGreek}"), pick(ALPHABETS["Greek"], i))
        letter = letter.when(hexadecimal, pick("abcdef", i)).otherwise(pick(ALPHABETS["Latin"], i))
        return (
            F.when(c.rlike("[0-9]"), number(i, 10).cast("string"))
            .when(c.rlike(r"\p{Lu}"), F.upper(letter))
            .when(c.rlike(r"\p{L}"), letter)
            .otherwise(c)
        )

    scrambled = F.array_join(F.transform(F.split(entity, ""), replace), "")
    # The end of an e-mail address names a kind of site, not a person.
    site = F.regexp_extract(entity, r"@.*(\.[\p{L}\p{N}\-]+)$", 1)
    scrambled = F.when(site != "", F.concat(F.left(scrambled, F.length(entity) - F.length(site)), site)).otherwise(scrambled)
    dotted = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: number(i, 256).cast("string")), ".")
    ending = lambda which: (
        F.when(entity.rlike(r"\p{IsCyrillic}"), ENDINGS["Cyrillic"][which]).when(entity.rlike(r"\p{IsGreek}"), ENDINGS["Greek"][which]).otherwise(ENDINGS["Latin"][which])
    )
    named = F.concat(F.left(scrambled, F.length(entity) - 1), F.when(gender == "he", ending(0)).otherwise(ending(1)))
    return F.when(is_address, dotted).when(gender.isin("he", "she"), named).otherwise(scrambled)


def words_after(titled: Column, titles: str) -> Column:
    """The different words of the names in ``titled`` that have one of the titles."""
    names = F.transform(F.filter(titled, lambda t: t.rlike(f"^(?:{titles}) ")), lambda t: F.regexp_replace(t, f"^(?:{TITLE}) (?:(?:{BOTH}) )*", ""))
    return F.array_distinct(F.flatten(F.transform(names, lambda n: F.split(n, " "))))


def words_of_untitled(untitled: Column, given: tuple[str, ...]) -> Column:
    """The words of the names in ``untitled`` that start with one of the given names."""
    return F.flatten(F.transform(F.filter(untitled, lambda n: F.substring_index(n, " ", 1).isin(*given)), lambda n: F.split(n, " ")))


def with_mentions(documents: DataFrame, text: Column, parts: str) -> DataFrame:
    """``documents`` with a column ``parts``: the entities of each text, what stands before each, and the tail.

    It is null for texts without entities.
    """
    titled, untitled, names, pattern = (fresh_name(documents, n) for n in ("_titled", "_untitled", "_names", "_pattern"))
    every = lambda p: F.array_distinct(F.regexp_extract_all(text, F.lit(p), F.lit(0)))
    rows = documents.withColumns({titled: every(TITLED), untitled: every(UNTITLED)})
    some = (F.size(titled) > 0) | (F.size(untitled) > 0)
    kinds = (("every", TITLE, GIVEN_HE + GIVEN_SHE), ("he", HE, GIVEN_HE), ("she", SHE, GIVEN_SHE))
    both = lambda titles, given: F.array_union(words_after(F.col(titled), titles), words_of_untitled(F.col(untitled), given))
    words = F.struct(*(both(titles, given).alias(n) for n, titles, given in kinds))
    rows = rows.withColumn(names, F.when(some, words))
    # Of words that start alike, the longer comes first.
    word = F.concat(F.lit("(?:"), F.array_join(F.sort_array(F.col(names)["every"], asc=False), "|"), F.lit(r")(?!\p{L})"))
    run = F.concat(F.lit(ANY + r"|(?<!\p{L})"), word, F.lit("(?: "), word, F.lit(")*"))
    # Most texts have no entity, and one search tells.
    rows = rows.withColumn(pattern, F.when(some, run).when(text.rlike(ANY), F.lit(ANY)))

    def gender(before: Column, words: Column) -> Column:
        """That of the title before a name, else of a title that the name or one of its words has elsewhere."""
        ends = lambda titles: before.rlike(rf"(?<!\p{{L}})(?:{titles}) (?:(?:{BOTH}) )*$")
        he, she = F.col(names)["he"], F.col(names)["she"]
        own = F.when(ends(HE), "he").when(ends(SHE), "she")
        first = F.when(F.array_contains(she, words[0]), "she").when(F.array_contains(he, words[0]), "he")
        return F.coalesce(own, first, F.when(F.arrays_overlap(she, words), "she").when(F.arrays_overlap(he, words), "he"), F.lit("any"))

    def mention(before: Column, entity: Column) -> Column:
        """One entity, or one for each word of a name."""
        one = lambda b, e, g: F.struct(b.alias("before"), e.alias("entity"), g.alias("gender"))
        words = F.split(entity, " ")
        is_name = F.col(names).isNotNull() & F.array_contains(F.col(names)["every"], words[0])
        each = F.transform(words, lambda w, i: one(F.when(i == 0, before).otherwise(" "), w, gender(before, words)))
        return F.when(is_name, each).otherwise(F.array(one(before, entity, F.lit(None).cast("string"))))

    between = F.split(text, F.col(pattern))
    found = F.regexp_extract_all(text, F.col(pattern), F.lit(0))
    rows = rows.withColumn(parts, F.when(F.col(pattern).isNotNull(), F.struct(between.alias("between"), found.alias("found"))))
    between, found = F.col(parts)["between"], F.col(parts)["found"]
    mentions = F.flatten(F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, mention))
    split = F.struct(mentions.alias("mentions"), F.element_at(between, -1).alias("tail"))
    return rows.withColumn(parts, F.when(F.size(found) > 0, split)).drop(titled, untitled, names, pattern)


def later_attempts(entities: DataFrame, key: str) -> DataFrame:
    """(name, attempt) of the entities that can't have their first surrogate."""
    taken = stored(entities.distinct().withColumn("attempt", F.lit(0)), "entities")
    while True:
        given = stored(taken.withColumn("given", same(surrogate(F.col("name"), F.col("gender"), key, F.col("attempt")))), "given")
        first = given.groupBy("given").agg(F.min(F.struct("attempt", "name", "gender")).alias("owner"), F.count(F.lit(1)).alias("k")).where("k > 1")
        shared = given.join(stored(first, "shared"), "given").where(F.struct("attempt", "name", "gender") != F.col("owner")).select("name", "gender")
        real = given.join(taken.select(F.col("name").alias("given")).distinct(), "given", "left_semi").select("name", "gender")
        clashes = stored(shared.union(real).distinct().withColumn("clash", F.lit(1)), "clashes")
        if clashes.isEmpty():
            return stored(taken.where("attempt > 0").select("name", "gender", "attempt"), "later-attempts")
        same_entity = (taken["name"] == clashes["name"]) & taken["gender"].eqNullSafe(clashes["gender"])
        moved = taken.join(clashes, same_entity, "left").select(taken["name"], taken["gender"], (F.col("attempt") + F.coalesce("clash", F.lit(0))).alias("attempt"))
        taken = stored(moved, "entities")


def replace_personal_data(documents: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``documents`` with surrogates in their texts; rows, order of columns and other columns stay.

    Null and empty texts, and texts without entities, stay as they are.  Each text is searched once: texts
    are stored cut at their entities.
    """
    parts, row, fix = (fresh_name(documents, n) for n in ("_parts", "_row", "_fixes"))
    text, columns = F.col(f"`{text_column}`"), documents.columns
    whole = F.when(F.col(parts).isNull(), text)  # else the parts hold the text
    cut = with_mentions(documents, text, parts).select(
        *(whole.alias(c) if c == text_column else F.col(f"`{c}`") for c in columns), parts, F.monotonically_increasing_id().alias(row)
    )
    cut = stored(cut, "cut-texts")
    mentions = cut.where(F.col(parts).isNotNull()).select(F.col(row).alias("row"), F.explode(F.col(parts)["mentions"]).alias("m"))
    found = mentions.select("row", same(F.col("m.entity")).alias("name"), F.col("m.gender").alias("gender"))
    later = later_attempts(found.select("name", "gender"), key)
    # Few texts, if any, have such entities.
    again = (found["name"] == later["name"]) & found["gender"].eqNullSafe(later["gender"])
    named = F.struct(F.concat_ws("|", later["name"], later["gender"]).alias("key"), F.col("attempt").alias("value"))
    fixes = stored(found.join(later, again).groupBy(F.col("row").alias(row)).agg(F.map_from_entries(F.collect_set(named)).alias(fix)), "fixes")

    attempt = lambda m: F.coalesce(F.try_element_at(F.col(fix), F.concat_ws("|", same(m["entity"]), m["gender"])), F.lit(0))
    replaced = F.transform(F.col(parts)["mentions"], lambda m: F.concat(m["before"], surrogate(m["entity"], m["gender"], key, attempt(m))))
    new = F.coalesce(F.concat(F.array_join(replaced, ""), F.col(parts)["tail"]), text)
    return cut.join(fixes, row, "left").select(*(new.alias(c) if c == text_column else F.col(f"`{c}`") for c in columns))


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates for personal data.  The key is read from the session."""
    return replace_personal_data(read(spark, tables_dir, "documents"), surrogate_key(spark))


def surrogate_key(spark: SparkSession) -> str:
    """The secret in the setting ``keymend.surrogates.key``.

    Where it is unset, the session gets a random one, so that nobody can guess surrogates from entities.
    Set it to give entities the same surrogates in later sessions.
    """
    if not spark.conf.get("keymend.surrogates.key", ""):
        spark.conf.set("keymend.surrogates.key", secrets.token_hex(32))
    return spark.conf.get("keymend.surrogates.key")
