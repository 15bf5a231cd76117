"""Replace personal data by made-up values of the same kind.

Detected are e-mail addresses, IPv4 addresses, card numbers, phone numbers,
national numbers (ddd-dd-dddd), access keys and passwords, and names after a
form of address. A surrogate follows from a secret key and the value, so a
value has one surrogate in the whole corpus and references stay intact. It
keeps the format: digits stay digits, letters keep their case, separators stay
in place, and so do country codes and the labels of secrets. E-mail addresses
move to a reserved domain and IPv4 addresses to a reserved range. A name
keeps its form of address, gender, script and number of words.

Surnames and given names have surrogates of their own, whatever the title or
case they come with, so "Mr John Smith" and "Mr. Smith" stay one family. In a
text that holds such a name, the surname alone is replaced too.

Two different values never share a surrogate, and none equals a value found in
the corpus: all surrogates are checked against each other and against the
values, and the few that collide are drawn again until none does.

Everything runs as Spark expressions. Null and empty texts stay as they are.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.expressions import let
from tallyspark.session import new_work_dir
from tallyspark.sources.tables import read_table

# Forms of address, by the gender they tell.
MALE = ("Mr", "Sir", "Herr", "Monsieur", "Señor", "Господин")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа")
# These tell none; given names after them are taken from the women's.
EITHER = ("Dr", "Prof", "Professor", "Doctor")
# Words that end a name in a headline, and offices that follow a form of address.
NO_NAMES = ("An", "And", "As", "At", "But", "By", "For", "From", "He", "Her", "His", "If", "In", "Into",
            "Is", "It", "Its", "Of", "On", "Or", "Our", "She", "So", "That", "The", "Their", "They", "This",
            "To", "Was", "We", "Were", "With", "You", "Ambassador", "Chair", "Chairman", "Chairwoman",
            "Director", "Governor", "Judge", "Justice", "Mayor", "Minister", "President", "Secretary",
            "Senator", "Speaker")
# Given names by gender and script.
GIVEN = {
    ("m", "latin"): ("Adam", "Bruno", "David", "Felix", "Hugo", "Jonas", "Leon", "Marco",
                     "Oscar", "Paul", "Simon", "Victor"),
    ("f", "latin"): ("Alice", "Clara", "Diana", "Elena", "Flora", "Irene", "Julia", "Laura",
                     "Maria", "Nora", "Sofia", "Vera"),
    ("m", "cyrillic"): ("Антон", "Борис", "Виктор", "Глеб", "Иван", "Лев", "Максим", "Павел"),
    ("f", "cyrillic"): ("Алла", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"),
}
# Surnames are built from these syllables.
SYLLABLES = {
    "latin": ("ba", "del", "fo", "gar", "ho", "kel", "lin", "mor", "nas", "per", "ro", "san",
              "tel", "ver", "wes", "zan"),
    "cyrillic": ("ба", "вар", "го", "дел", "ка", "лин", "мо", "нар", "пет", "ро", "сан", "то",
                 "фед", "хол", "чер", "шу"),
}
SYLLABLES_IN_NAME = 5
# After so many collisions a kind of value counts as crowded, and its surrogates grow longer.
CROWDED = 6

_TITLE = f"(?:{'|'.join(MALE + FEMALE + EITHER)})\\.? "
# A word of a name is taken to its end: McDonald, O'Brien, Jean-Luc, or an initial.
# "A" ends a name too, unless it is an initial.
_NO_NAME = rf"(?:A(?!\.)|{'|'.join(NO_NAMES)})(?![\p{{L}}\p{{M}}'’-])"
_WORD = (rf"(?!{_TITLE}|{_NO_NAME})\p{{Lu}}(?:\.(?= ?\p{{Lu}})|[\p{{L}}\p{{M}}]*+"
         r"(?:(?:-|['’](?=\p{L}{2}))[\p{L}\p{M}]++)*+)")
_PARTICLE = r"(?:von|van|vom|zu|zur|de|der|den|des|del|della|di|da|do|dos|du|la|las|los|le|al|el|bin|ibn|ben|ter|ten)"
# A label may end a longer word, as in DB_PASSWORD, and be quoted, as in JSON.
_LABEL = (r"(?:password|passwd|pwd|secret(?:[_-]?access)?(?:[_-]?key)?|token|api[_-]?key)"
          r"\\?[\"']?\s*+[=:]{1,2}>?\s*+")
# A secret ends at its closing quote or, without one, at white space or any quote.
_SECRET = (r"(?:\"(?=[^\"\n]*[\p{L}\p{N}])(?:[^\"\\\n]|\\.){6,}+(?=\")"
           r"|'(?=[^'\n]*[\p{L}\p{N}])(?:[^'\\\n]|\\.){6,}+(?=')"
           r"|\\?[\"']?(?=[^\s\"'\p{L}\p{N}]*+[\p{L}\p{N}])[^\s\"']{6,}+)")
# Kinds of values besides secrets, in order of precedence.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "key": r"AKIA[0-9A-Z]{16}(?![A-Za-z0-9])",
    "ip": r"(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "national": r"\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})|\(\d{2,4}\)|\d{3}[.-](?=\d{3}[.-]))"
             r"(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    "card": r"\d(?:[ -]?\d){12,18}(?!\d)",
    "name": rf"{_TITLE}(?:{_PARTICLE} )*+{_WORD}(?: (?:{_PARTICLE} )*+{_WORD})*+",
}
# A value starts where a word could, which spares most places the closer look;
# only the label of a secret may start inside a word.
ANY_VALUE = (rf"(?<![A-Za-z0-9_.%+@-])(?:{'|'.join(PATTERNS.values())})"
             rf"|(?=[PpSsTtAa])(?i:{_LABEL}){_SECRET}")

# Attempts for names are kept by surname and by person.
_SURNAME, _PERSON = "surname ", "person "
_DIGITS = "0123456789"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def entities(text: Column) -> Column:
    """The values found in a text, in order."""
    return F.regexp_extract_all(text, F.lit(ANY_VALUE), F.lit(0))


def with_mentions(text: Column) -> Column:
    """``ANY_VALUE``, and for a text that holds names also their surnames on their own.

    After "The" or before another capital word, as in "The White House", such a
    word belongs to another name and stays.
    """
    names = F.filter(entities(text), lambda value: value.rlike(f"^{_TITLE}"))
    surnames = F.filter(F.flatten(F.transform(names, lambda name: let(_name_words(name), _surnames))),
                        lambda word: F.length(word) > 1)
    spelt = F.array_distinct(F.flatten(F.transform(surnames, lambda word: F.array(
        word, F.upper(word), F.when(word == F.upper(word), F.initcap(word)).otherwise(word)))))
    # In falling order, a longer surname comes before its own beginning.
    return let(spelt, lambda words: F.when(F.size(words) > 0, F.concat(
        F.lit(rf"{ANY_VALUE}|(?<![\p{{L}}\p{{M}}\p{{N}}_]|The )(?:"), F.array_join(F.sort_array(words, False), "|"),
        F.lit(r")(?![\p{L}\p{M}\p{N}_]| \p{Lu}\p{Ll})"))).otherwise(F.lit(ANY_VALUE)))


def entity_kind(value: Column) -> Column:
    """The kind of a found value."""
    kind = F.lit("name")
    for name, pattern in reversed(list(PATTERNS.items())[:-1]):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    return F.when(value.rlike(f"^(?i:{_LABEL})"), F.lit("secret")).otherwise(kind)


def _pick(options: tuple[str, ...] | str, *seed: Column) -> Column:
    """One of the options, chosen by the seed."""
    place = F.pmod(F.xxhash64(*seed), F.lit(len(options)))
    if isinstance(options, str):
        return F.substring(F.lit(options), (place + 1).cast("int"), F.lit(1))
    return F.get(F.array(*map(F.lit, options)), place.cast("int"))


def _reshuffled(body: Column, seed: Column) -> Column:
    """Other digits and letters in place of those of a value."""
    def shuffled(letters: Column) -> Column:
        def other(char: Column, at: Column) -> Column:
            place = F.pmod(F.xxhash64(seed, at), F.length(letters)).cast("int") + 1
            letter = F.substring(letters, place, F.lit(1))
            return (F.when(char.rlike(r"\p{N}"), _pick(_DIGITS, seed, at))
                    .when(char.rlike(r"\p{Lu}"), F.upper(letter))
                    .when(char.rlike(r"\p{L}"), letter).otherwise(char))

        return F.array_join(F.transform(F.split(body, ""), other), "")

    return let(F.when(body.rlike("^[0-9a-f]+$"), F.lit("abcdef")).otherwise(F.lit(_LOWER)), shuffled)


def _name_words(name: Column) -> Column:
    """The words of a name after its form of address, if it has one."""
    return F.split(F.regexp_replace(name, f"^{_TITLE}", ""), " ")


def _is_given(word: Column, at: Column, words: Column) -> Column:
    """Whether a word is an initial or the first of several, but no particle."""
    return word.rlike(r"^\p{L}\.$") | (
        (at == 0) & (F.size(words) > 1) & ~word.rlike(f"^{_PARTICLE}$"))


def _surnames(words: Column) -> Column:
    return F.filter(words, lambda word, at: ~_is_given(word, at, words) & ~word.rlike(f"^{_PARTICLE}$"))


def _is_male(name: Column) -> Column:
    return name.rlike(f"^(?:{'|'.join(MALE)})\\b")


def _person(name: Column) -> Column:
    """Gender, given names and surnames of a name, in lower case."""
    return let(_name_words(name), lambda words: F.concat(
        F.lit(_PERSON), F.when(_is_male(name), "m|").otherwise("f|"),
        F.lower(F.array_join(F.filter(words, lambda w, at: _is_given(w, at, words)), " ")), F.lit("|"),
        F.lower(F.array_join(_surnames(words), " "))))


def _seed(key: str, attempt: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("\x00", F.lit(key), attempt.cast("string"), value), 256)


def _by_script(word: Column, build: Callable[[str], Column]) -> Column:
    return F.when(word.rlike(r"\p{IsCyrillic}"), build("cyrillic")).otherwise(build("latin"))


def _other_surname(word: Column, key: str, attempt: Column) -> Column:
    """The surname that stands for another one, however that is spelt."""
    return let(_seed(key, attempt, F.lower(word)), lambda seed: _by_script(word, lambda script: F.initcap(
        F.concat(*[_pick(SYLLABLES[script], seed, F.lit(i)) for i in range(SYLLABLES_IN_NAME)],
                 F.when(attempt < CROWDED, "").otherwise(F.array_join(F.transform(
                     F.sequence(F.lit(1), F.floor(attempt / CROWDED)),
                     lambda i: _pick(SYLLABLES[script], seed, -i)), ""))))))


def _other_given(word: Column, male: Column, key: str, attempt: Column) -> Column:
    """The given name or initial for another one. Each attempt joins one more to it."""
    initial = word.rlike(r"^\p{L}\.$")

    def names(script: str) -> Column:
        m, f = (F.array(*map(F.lit, GIVEN[gender, script])) for gender in "mf")
        return F.transform(F.when(male, m).otherwise(f), lambda name: F.when(
            initial, F.concat(F.substring(name, 1, 1), F.lit("."))).otherwise(name))

    def pick(i: Column) -> Column:
        # No name stands for itself.
        return let(F.filter(_by_script(word, names), lambda name: F.lower(name) != F.lower(word)), lambda left: F.get(
            left, F.pmod(F.xxhash64(_seed(key, i, F.lower(word))), F.size(left)).cast("int")))

    return F.array_join(F.transform(F.sequence(F.lit(0), attempt), pick), "-")


def _name(name: Column, key: str, attempt_of: Callable[[Column], Column]) -> Column:
    """Another name after the same form of address, word by word."""
    def replaced(words: Column) -> Column:
        def other(word: Column, at: Column) -> Column:
            surname = _other_surname(word, key, attempt_of(F.concat(F.lit(_SURNAME), F.lower(word))))
            shouted = (F.length(word) > 1) & (word == F.upper(word))
            return (F.when(_is_given(word, at, words), _other_given(
                        word, _is_male(name), key, attempt_of(_person(name))))
                    .when(word.rlike(f"^{_PARTICLE}$"), word)
                    .when(shouted, F.upper(surname)).otherwise(surname))

        return F.array_join(F.transform(words, other), " ")

    return F.concat(F.regexp_extract(name, f"^{_TITLE}", 0), let(_name_words(name), replaced))


def drawn_parts(value: Column) -> Column:
    """What gets a surrogate of its own: a value or, of a name, the surnames and the person."""
    surnames = F.transform(let(_name_words(value), _surnames), lambda w: F.concat(F.lit(_SURNAME), F.lower(w)))
    return F.when(value.rlike(f"^{_TITLE}"), F.concat(surnames, F.array(_person(value)))).otherwise(F.array(value))


def draw_part(part: Column, key: str, attempt: Column) -> Column:
    """The surrogate of a part. Those of persons differ if their given names or surnames do."""
    surname = F.concat(F.lit(_SURNAME), F.lower(_other_surname(
        F.substring(part, F.lit(len(_SURNAME) + 1), F.length(part)), key, attempt)))
    given = F.transform(F.split(F.split_part(part, F.lit("|"), F.lit(2)), " "), lambda word: F.when(
        word == "", word).otherwise(_other_given(word, part.startswith(f"{_PERSON}m"), key, attempt)))
    person = F.concat_ws("|", F.lit("drawn"), F.split_part(part, F.lit("|"), F.lit(1)),
                         F.array_join(given, " "), F.split_part(part, F.lit("|"), F.lit(3)))
    return (F.when(part.startswith(_SURNAME), surname).when(part.startswith(_PERSON), person)
            .otherwise(surrogate(part, key, lambda _: attempt)))


def surrogate(value: Column, key: str, attempt_of: Callable[[Column], Column]) -> Column:
    """The surrogate of a value. Each attempt, told by the value or part of a name, gives another one."""
    def draw(seed: Column, attempt: Column) -> Column:
        ip = F.concat_ws(".", (F.pmod(F.xxhash64(seed), F.lit(16)) + 240).cast("string"), *[
            F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(256)).cast("string") for i in range(3)])
        mail = F.concat(
            _reshuffled(F.substring_index(value, "@", 1), seed), F.lit("@"),
            _reshuffled(F.regexp_extract(value, "@([^.]+)", 1), F.reverse(seed)),
            F.when(attempt > 0, attempt.cast("string")).otherwise(""), F.lit(".example.org"))
        label = F.regexp_extract(value, rf"^(?i:{_LABEL})\\?[\"']?|^AKIA|^\+\d{{1,3}}(?=[ .(-])", 0)
        labelled = F.concat(label, _reshuffled(
            F.substring(value, F.length(label) + 1, F.length(value)), seed))
        # A secret with few letters and digits has few others of its form.
        secret = F.concat(labelled, F.when(attempt > 0, attempt.cast("string")).otherwise(""))
        # So has a short number; an address leaves the reserved range for that of version 6.
        more = F.when(attempt < CROWDED, "").otherwise(attempt.cast("string"))
        wide_ip = F.concat(F.lit("2001:db8::"), F.regexp_replace(
            F.substring(F.sha2(seed, 256), 1, 16), "(.{4})(?!$)", "$1:"))
        return let(entity_kind(value), lambda kind: (
            F.when(kind == "email", mail)
            .when(kind == "ip", F.when(attempt < CROWDED, ip).otherwise(wide_ip))
            .when(kind == "secret", secret).when(kind.isin("key", "phone"), F.concat(labelled, more))
            .when(kind == "name", _name(value, key, attempt_of))
            .otherwise(F.concat(_reshuffled(value, seed), more))))

    return let(attempt_of(value), lambda attempt: let(
        _seed(key, attempt, value), lambda seed: draw(seed, attempt)))


def redrawn_values(docs: DataFrame, key: str) -> DataFrame:
    """Values and parts of names whose first surrogate collides, with the attempt that does not.

    A surrogate that several values share stays with the smallest of them.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "surrogates")
    values = docs.select(F.explode(entities(F.col("text"))).alias("found")).distinct().select(
        F.explode(drawn_parts(F.col("found"))).alias("value")).distinct()
    values.select("value", F.lit(0).alias("attempt"),
                  draw_part(F.col("value"), key, F.lit(0)).alias("surrogate")
                  ).write.parquet(f"{path}/0")
    turn = 0
    while True:
        drawn = spark.read.parquet(f"{path}/{turn}")
        owners = drawn.groupBy("surrogate").agg(F.min("value").alias("owner"))
        taken = drawn.select(F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        checked = drawn.join(owners, "surrogate").join(taken, "surrogate", "left")
        clash = (F.col("value") != F.col("owner")) | F.col("real").isNotNull()
        if checked.where(clash).isEmpty():
            return drawn.where("attempt > 0").select("value", "attempt")
        attempt = F.col("attempt") + clash.cast("int")
        checked.select("value", attempt.alias("attempt"), F.when(
            clash, draw_part(F.col("value"), key, attempt)).otherwise(F.col("surrogate"))
            .alias("surrogate")).write.parquet(f"{path}/{turn + 1}")
        turn += 1


def free_name(docs: DataFrame, name: str) -> str:
    """The name, with as many underscores before it as no column of the documents needs."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def replace_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Documents with surrogates in their ``text``; all other columns stay.

    The values' surrogates are listed in ``surrogates``, in order of the text; a
    column of that name is replaced. Keep the ``key`` secret, and use it again for
    equal surrogates in a later run. Without one, a new key is drawn, which
    nobody learns.
    """
    key = key or secrets.token_hex(32)
    redrawn = redrawn_values(docs, key)
    redraws, owner, pattern = (free_name(docs, n) for n in ("redrawn", "of", "pattern"))
    text, attempts = F.col("text"), F.lit(None).cast("map<string,int>")
    marked = docs.withColumn(redraws, attempts)
    if not redrawn.isEmpty():
        found = docs.select(F.col("doc_id").alias(owner), F.explode(F.flatten(
            F.transform(entities(text), drawn_parts))).alias("value"))
        # Written first, so that Spark knows its size and need not shuffle texts for a few redraws.
        path = f"{new_work_dir(docs.sparkSession, 'surrogates')}/attempts"
        (found.join(redrawn, "value").distinct().groupBy(owner).agg(
            F.map_from_entries(F.collect_list(F.struct("value", "attempt"))).alias(redraws))
         .write.parquet(path))
        attempts = docs.sparkSession.read.parquet(path)
        marked = docs.join(attempts, docs["doc_id"].eqNullSafe(attempts[owner]), "left").drop(owner)

    def other(value: Column) -> Column:
        return surrogate(value, key, lambda part: F.coalesce(F.col(redraws)[part], F.lit(0)))

    marked = marked.withColumn(pattern, with_mentions(text))
    marked = marked.withColumn("surrogates", F.transform(
        F.regexp_extract_all(text, F.col(pattern), F.lit(0)), other))
    between = F.split(text, F.col(pattern), -1)
    filled = F.array_join(F.zip_with(
        between, F.col("surrogates"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return marked.withColumn(
        "text", F.when(F.size("surrogates") > 0, filled).otherwise(text)).drop(redraws, pattern)


def surrogate_corpus(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """The corpus with surrogates for personal data, and how many each document has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key).select(
        "doc_id", "text", F.coalesce(F.size("surrogates"), F.lit(0)).alias("n_replaced"),
        "surrogates")
