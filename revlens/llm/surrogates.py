"""Personal data and secrets in texts, replaced by surrogates of the same kind and form.

A surrogate is drawn from a keyed hash of what the entity denotes, so the same person, number or
address gets the same surrogate in every text, and nobody without the key can tell which original
it stands for.  Surrogates that would coincide with each other or with a real entity are drawn
again.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.tables import BROADCAST_IDS, saved, table

#: Where the key of the surrogates is taken from.
KEY_CONF, KEY_VARIABLE = "revlens.surrogate.key", "REVLENS_SURROGATE_KEY"

MALE_TITLES = ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "господин", "г-н")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа", "г-жа")
NEUTRAL_TITLES = ("Dr", "Doctor", "Doktor", "Docteur", "Prof", "Professor", "Professeur", "Mx", "доктор", "профессор")
#: Syllables of surrogate names: beginnings and middles for each script, endings for each use.
SYLLABLES = {
    "latin": ("Bar Cor Dal Fer Gar Hol Jor Kel Lan Mar Nor Pel Ros Sal Tor Wil".split(), "a be di e fo ga i li mo na o ra se ti u vi".split()),
    "cyrillic": ("Бар Вол Гор Дар Зор Кол Лад Мар Нов Ост Пол Рос Сав Тар Фед Яр".split(), "а бе ви го да е ли мо на о ра се ти у хо ча".split()),
}
ENDINGS = {
    ("latin", "male"): "ard bert do las mund nor ric ton".split(), ("latin", "female"): "bella cia dra lia lina na nda tta".split(),
    ("latin", "family"): "berg dale feld ler man ner ris sen".split(),
    ("cyrillic", "male"): "бор вид дан мир рий слав тин ян".split(), ("cyrillic", "female"): "вия да дия лана лия мира на рина".split(),
    ("cyrillic", "family"): "бенко венко денко ленко менко ненко ренко тенко".split(),
}
#: Phrases after which people give their name.
INTRODUCTIONS = ("my name is", "my name's", "ich heiße", "mein name ist", "je m'appelle", "mon nom est", "me llamo", "mi nombre es", "меня зовут")
#: One or more titles, as in "Frau Prof. Dr.", or such a phrase, and a capitalised word without a possessive ending.
TITLES = rf"(?:(?:{'|'.join(MALE_TITLES + FEMALE_TITLES + NEUTRAL_TITLES)})\.? ){{1,4}}+"
LEAD = rf"(?:(?iu:{'|'.join(INTRODUCTIONS)}) (?:{TITLES})?+|{TITLES})"
WORD = r"\p{Lu}(?=['’-]?\p{L})\p{L}*+(?:['’-](?!s(?!\p{L}))\p{L}++){0,8}+"
#: First letters of titles, and of introductions in either case; looking at these first spares most words the whole search.
INITIALS = rf"(?=[{''.join(sorted({t[0] for t in MALE_TITLES + FEMALE_TITLES + NEUTRAL_TITLES}))}]|(?iu:[{''.join(sorted({i[0] for i in INTRODUCTIONS}))}]))"
NAME = rf"(?<![\p{{L}}\p{{N}}]){INITIALS}{LEAD}{WORD}(?: {WORD})?"
EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)"
#: Eight groups of hexadecimal digits, or fewer with a gap and some digit.
LONG_ADDRESS = (r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
                r"|(?=[A-Fa-f:]{0,20}\d)[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\w:])")
#: Long runs with a digit in them, and shorter ones of capitals and digits.
SECRET = (r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{32,}+"
          r"|(?<![A-Za-z0-9_-])(?=[A-Z]++[0-9]|[0-9]++[A-Z])[A-Z0-9]{20,}+(?![a-z_-])")
#: What is said to be a password or key: anything after "=", and after a colon what holds a digit.
KEYED = "(?i:password|passwd|pwd|secret|token|api_key|apikey|access_key)"
PASSWORD = rf"""(?<=[=:][ "']{{0,2}})(?:(?<={KEYED}=["']?)[^\s"'&,;<>]{{4,}}+|(?<={KEYED}: ?["']?)(?=[^\s\d]*+\d)[^\s"'&,;<>]{{6,}}+)"""
CARD = r"(?<![\w])\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?!\w)"
#: Bank accounts with a country, and social security numbers.
ACCOUNT = r"(?<!\w)[A-Z]{2}\d{2}(?=(?:[A-Z ]{0,9}\d){8})(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)|(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
PHONE = (r"(?<![\w])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)"
         r"|(?<!\w)(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\w)|(?<!\w)\(?0\d{2,4}\)? \d{3,4} ?\d{3,4}(?!\w)")
KINDS = (EMAIL, NAME, ADDRESS, LONG_ADDRESS, ACCOUNT, SECRET, CARD.replace(r"\1", r"[ -]?").replace("([ -]?)", "[ -]?"), PHONE, PASSWORD)
#: No entity begins inside a word or with white space, so one look rules out most places for all kinds.
ENTITY = rf"(?<![A-Za-z0-9])(?=\S)(?:{'|'.join(f'(?:{p})' for p in KINDS)})"


def _kind(entity: Column) -> Column:
    whole = lambda pattern: entity.rlike(rf"^(?:{pattern})$")
    return (F.when(whole(EMAIL), "email").when(whole(ADDRESS), "address").when(whole(LONG_ADDRESS), "long address").when(whole(NAME), "name")
            .when(whole(ACCOUNT), "account").when(whole(SECRET), "secret").when(whole(CARD), "card").when(whole(PHONE), "phone").otherwise("secret"))


def _untitled(name: Column) -> Column:
    return F.regexp_replace(name, f"^{LEAD}", "")


def _denoted(written: Column, kind: Column) -> Column:
    """What an entity stands for, regardless of how it is written."""
    return (F.when(kind.isin("card", "phone"), F.regexp_replace(written, r"\D", "")).when(kind == "account", F.regexp_replace(written, "[ -]", ""))
            .when(kind.isin("email", "long address"), F.lower(written)).when(kind == "name", F.lower(_untitled(written))).otherwise(written))


def _mentions(text: Column) -> Column:
    """All entities of a text in order: what was written, its kind and what it denotes."""
    def parsed(found: Column) -> Column:
        return _once(_kind(found), lambda kind: F.struct(found.alias("written"), kind.alias("kind"), _denoted(found, kind).alias("denoted")))
    return F.transform(F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)), parsed)


def _number(stream: Column, at: Column | int, below: int) -> Column:
    """A number under ``below`` from four hexadecimal digits of a keyed stream."""
    return F.conv(F.substr(stream, F.lit(at) * 4 % 256 + 1, F.lit(4)), 16, 10).cast("int") % below


def _pick(choices: list[str], number: Column) -> Column:
    return F.get(F.array(*map(F.lit, choices)), number)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used, also inside of lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _refilled(form: Column, stream: Column, keep: Column | int = 0, punctuated: bool = True) -> Column:
    """``form`` with each digit and letter but the first ``keep`` replaced by another of its class.

    What stands for the n-th of them depends on n and the stream alone, not on the punctuation;
    unless ``punctuated``, all characters count, which takes linear time for forms of any length.
    """
    def one(char: Column, i: Column, hexadecimal: Column) -> Column:
        before = F.length(F.regexp_replace(F.substr(form, F.lit(1), i), "[^0-9A-Za-z]", "")) if punctuated else i
        of = lambda symbols: F.substr(F.lit(symbols), _number(stream, before, len(symbols)) + 1, F.lit(1))
        return (F.when(before < keep, char).when(char.rlike("[0-9a-f]") & hexadecimal, of("0123456789abcdef")).when(char.rlike("[0-9]"), of("0123456789"))
                .when(char.rlike("[a-z]"), of("abcdefghijklmnopqrstuvwxyz")).when(char.rlike("[A-Z]"), of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).otherwise(char))
    return _once(form.rlike("^(?:[0-9a-f]{32,}+|[0-9a-f]{0,4}:[0-9a-f:]++)$"), lambda hexadecimal: F.array_join(
        F.transform(F.split(form, ""), lambda char, i: one(char, i, hexadecimal)), ""))


def _titled(name: Column, titles: tuple[str, ...]) -> Column:
    """Whether one of ``titles`` is among those before a name."""
    return F.arrays_overlap(F.split(F.regexp_extract(name, f"^{LEAD}", 0), r"\.? "), F.array(*map(F.lit, titles)))


def _name(written: Column, key: str, attempt: Column) -> Column:
    """Titles as written, then a given name of their gender and a family name; single names count as family names."""
    title = F.regexp_extract(written, f"^{LEAD}", 0)

    def word(name: Column, family: Column) -> Column:
        stream = _stream(key, F.lit("name"), F.lower(name), attempt)
        made = None
        for script, (first, middle) in SYLLABLES.items():
            ending = lambda use: _pick(ENDINGS[script, use], _number(stream, 2, 8))
            # Each new attempt adds a syllable, so that there is always a name left.
            more = F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda k: _pick(middle, _number(stream, k + 3, 16))), "")
            female = _titled(written, FEMALE_TITLES) | (~_titled(written, MALE_TITLES) & (_number(stream, 1, 2) == 0))
            built = F.concat(_pick(first, _number(stream, 0, 16)), more, F.when(family, ending("family")).when(female, ending("female")).otherwise(ending("male")))
            made = built if made is None else F.when(name.rlike(r"\p{IsCyrillic}"), built).otherwise(made)
        return F.when(name == F.upper(name), F.upper(made)).otherwise(made)

    words = F.split(F.substr(written, F.length(title) + 1), " ")
    return F.concat(title, F.array_join(F.transform(words, lambda w, i: word(w, i == F.size(words) - 1)), " "))


def _stream(key: str, kind: Column, denoted: Column, attempt: Column) -> Column:
    """256 hexadecimal digits that depend on the key and the entity."""
    seed = F.concat_ws("\u001f", F.lit(key), kind, denoted, attempt.cast("string"))
    return F.concat(F.sha2(seed, 512), F.sha2(F.concat(F.lit(key), F.sha2(seed, 512)), 512))


def surrogate(written: Column, kind: Column, denoted: Column, key: str, attempt: Column) -> Column:
    """What to write instead of an entity.

    Numbers keep their punctuation, a phone number its country code, an e-mail address its shape
    but moves to a domain reserved for examples; network addresses stay valid; secrets keep length
    and alphabet; names keep title, gender, script and case.
    """
    return _once(_stream(key, kind, denoted, attempt), lambda stream: _drawn(written, kind, denoted, key, attempt, stream))


def _drawn(written: Column, kind: Column, denoted: Column, key: str, attempt: Column, stream: Column) -> Column:
    country = F.when(written.startswith("+"), F.length(denoted) - 10).when(written.rlike("^[A-Z]"), 2).when(written.rlike(r"^\(?0"), 1).otherwise(0)
    # Forms that may be short get longer with each attempt, so that there is always one left.
    more = F.substr(F.sha2(stream, 256), F.lit(1), 2 * attempt)
    email = F.concat(_refilled(F.regexp_extract(written, "^[^@]+", 0), stream), more, F.lit("@"),
                     _refilled(F.regexp_extract(written, "@([^.]+)", 1), F.reverse(stream)), F.lit(".example.org"))
    address = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: _number(stream, i, 256).cast("string")), ".")
    return (F.when(kind == "email", email).when(kind == "address", address).when(kind == "name", _name(written, key, attempt))
            .when(kind.isin("phone", "account"), _refilled(written, stream, country)).when(kind == "long address", _refilled(F.lower(written), stream))
            .when(kind == "secret", F.concat(_refilled(written, stream, punctuated=False), more)).otherwise(_refilled(written, stream)))


def _known_names(mentions: Column, shown: Column) -> Column:
    """Words of the names that a text introduces with a title, in lower case, and what stands for each.

    Titles that tell a gender come first, so that their given names hold for the whole text.
    """
    names = F.filter(F.zip_with(mentions, shown, lambda m, s: F.struct(m["kind"].alias("kind"), m["written"].alias("written"), s.alias("shown"))),
                     lambda n: n["kind"] == "name")
    gendered = lambda n: _titled(n["written"], MALE_TITLES + FEMALE_TITLES)
    words = lambda names: F.struct(F.flatten(F.transform(names, lambda n: F.split(F.lower(_untitled(n["written"])), " "))).alias("words"),
                                   F.flatten(F.transform(names, lambda n: F.split(F.initcap(_untitled(n["shown"])), " "))).alias("shown"))
    return _once(names, lambda all_: _once(F.concat(F.filter(all_, gendered), F.filter(all_, lambda n: ~gendered(n))), words))


def _renamed(text: Column, known: Column) -> Column:
    """``text`` with surrogates for the capitalised words that are ``known`` names."""
    pattern = rf"(?<![\p{{L}}\p{{N}}]){WORD}"

    def one(word: Column) -> Column:
        made = F.get(known["shown"], (F.array_position(known["words"], F.lower(word)) - 1).cast("int"))
        return F.coalesce(F.when(word == F.upper(word), F.upper(made)).otherwise(made), word)
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), one)
    return F.array_join(F.flatten(F.zip_with(F.split(text, pattern), F.concat(found, F.array(F.lit(""))), lambda a, b: F.array(a, b))), "")


def _redrawn(entities: DataFrame, key: str, tries: int = 20) -> DataFrame:
    """Entities whose first surrogate is taken, with the number of the attempt that is free.

    ``entities`` has one row for each kind and denotation.  Of several entities with one surrogate
    the first keeps it.
    """
    drawn = entities.withColumn("attempt", F.lit(0))
    for _ in range(tries):
        shown = surrogate(F.col("written"), F.col("kind"), F.col("denoted"), key, F.col("attempt"))
        drawn = saved(drawn.select("kind", "denoted", "written", "attempt", _denoted(shown, F.col("kind")).alias("as")))
        # Same surrogate as a smaller entity, or as a real one.
        rivals = drawn.groupBy("kind", "as").agg(F.min("denoted").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n")
        real = entities.select("kind", F.col("denoted").alias("as"), F.lit(True).alias("real"))
        taken = (F.col("keeper").isNotNull() & (F.col("keeper") != F.col("denoted"))) | F.col("real").isNotNull()
        drawn = saved(drawn.join(rivals, ["kind", "as"], "left").join(real, ["kind", "as"], "left")
                      .select("kind", "denoted", "written", (F.col("attempt") + taken.cast("int")).alias("attempt"), taken.alias("taken")))
        if drawn.where("taken").isEmpty():
            return drawn.where("attempt > 0").select("kind", "denoted", "attempt")
    raise RuntimeError(f"no free surrogates after {tries} attempts")


def surrogate_key(spark: SparkSession) -> str:
    """The key that the setting or else the environment variable names; without one, a new key that nobody keeps."""
    return spark.conf.get(KEY_CONF, None) or os.environ.get(KEY_VARIABLE) or secrets.token_hex(32)


def replace_entities(docs: DataFrame, key: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All columns of ``docs``, with surrogates in ``text_column``, and ``n_entities`` (which replaces a column of that name).

    Found are e-mail and network addresses, people after a title or where they give their name,
    phone, card, account and social security numbers, long random-looking secrets, and what is
    written after ``password=`` and the like.  Where a text names a person, the capitalised words
    of that name get the same surrogates in the rest of the text; these are not counted.

    Runs with the same ``key`` give the same surrogates; by default it is that of ``surrogate_key``.
    Text without entities is unchanged; null stays null with 0 entities.  Repeated rows, and rows
    without id or with a repeated one, are treated like others.
    """
    key = key or surrogate_key(docs.sparkSession)
    text = F.col(text_column)
    mentions = saved(docs.select(F.col(id_column).alias("id"), F.explode(_mentions(text)).alias("m")).select("id", "m.*"))
    entities = mentions.groupBy("kind", "denoted").agg(F.min("written").alias("written"))
    redrawn = saved(_redrawn(saved(entities), key))
    # Later attempts of the few entities that need one travel with the documents that mention them.
    attempts = saved(mentions.join(redrawn, ["kind", "denoted"]).select(F.col("id").alias("of_"), F.concat("kind", F.lit(" "), "denoted").alias("entity"), "attempt").distinct()
                     .groupBy("of_").agg(F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias("attempts_")))
    count = attempts.count()
    rows = docs.withColumn("attempts_", F.lit(None).cast("map<string,int>")) if not count else docs.join(
        F.broadcast(attempts) if count <= BROADCAST_IDS // 10 else attempts, F.col(id_column).eqNullSafe(F.col("of_")), "left").drop("of_")

    attempt = lambda m: F.coalesce(F.get(F.map_values(F.map_filter("attempts_", lambda k, _: k == F.concat(m["kind"], F.lit(" "), m["denoted"]))), F.lit(0)), F.lit(0))
    shown = F.transform("mentions_", lambda m: surrogate(m["written"], m["kind"], m["denoted"], key, attempt(m)))
    between = F.split(text, ENTITY)
    joined = lambda between, shown: F.array_join(F.flatten(F.zip_with(between, F.concat(shown, F.array(F.lit(""))), lambda a, b: F.array(a, b))), "")
    neutral = lambda m: (m["kind"] == "name") & ~_titled(m["written"], MALE_TITLES + FEMALE_TITLES)
    renamed = _once(_known_names(F.col("mentions_"), F.col("shown_")), lambda known: joined(
        F.transform(between, lambda part: _renamed(part, known)),
        F.zip_with("mentions_", "shown_", lambda m, s: F.when(neutral(m), F.concat(F.regexp_extract(m["written"], f"^{LEAD}", 0), _renamed(_untitled(m["written"]), known))).otherwise(s))))
    named = F.exists("mentions_", lambda m: m["kind"] == "name")
    return (rows.withColumn("mentions_", _mentions(text)).withColumn("shown_", shown)
            .withColumn(text_column, F.when(named, renamed).when(F.size("mentions_") > 0, joined(between, F.col("shown_"))).otherwise(text))
            .withColumn("n_entities", F.greatest(F.size("mentions_"), F.lit(0))).drop("mentions_", "shown_", "attempts_"))


def document_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates for personal data and secrets."""
    return replace_entities(table(spark, folder, "documents").select("doc_id", "text"))
