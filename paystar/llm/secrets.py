"""Secrets in texts: tokens and values found by patterns and judged by a random forest.

The patterns find every long token that could be a key, every value that is assigned to a name such as
``password``, and every password in a URL. Most of these are harmless: digests, names of files, numbers,
identifiers, placeholders, references to variables. A forest of decision trees removes those. It looks at
the token's length, its changes between kinds of characters, how much of it common words cover, whether
it is part of a path, and the words around it.
"""

from __future__ import annotations

import math
import random
import re
import string
import uuid
from collections import Counter

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm.tasks import as_texts, map_batches, unused_name

_CANDIDATE = re.compile(r"[A-Za-z0-9_+/.~-]{16,}={0,2}")
_ASSIGNED = re.compile(r"[:=]\s*[\"'`]?$")

# names whose values may be secret, and those among them that nearly always hold one
_STRONG_NAME = (r"(?:credential|passphrase|passwd|passwor[dt]|pwd|secret|mot[ _-]?de[ _-]?passe|contrase(?:ñ|n|ni)a|kennwort|geheimnis|senha|"
                r"(?<![a-z])(?:pass|pw|mdp|clave)(?![a-z]))")
_SECRET_NAME = rf"(?:api|auth|bearer|client|key|private|token|{_STRONG_NAME})"
# what stands between such a name and its value's sign: the rest of the name, quotes or brackets, a type
_TO_SIGN = r"[\w.-]{0,40}[\"'`\])]{0,3}(?:\s*:\s*\w{1,20})?\s*"
_SIGN = re.compile(r"[:=]+>?(?!//)")
_NAMED = re.compile(rf"{_SECRET_NAME}{_TO_SIGN}$", re.I)
_STRONG = re.compile(rf"(?:{_STRONG_NAME}{_TO_SIGN}[:=]+>?\s*[a-z]?[\"'`]?|(?:<|--)[\w:.-]*{_STRONG_NAME}[\w.-]*(?:>|\s+[\"'`]?))$", re.I)
_QUOTED = re.compile(r"\s*[a-zA-Z]?([\"'`])((?:\\.|(?!\1)[^\\\n])+)\1")
_PLAIN = re.compile(r"[^\S\n]*[\"'`]?(?=[^\s\"'`])")
_PLAIN_END = re.compile(r"[\s\"'`]|[&;,][\w.-]{1,40}[:=]|</?\w{1,20}\s*/?>|$")
_OPTION = re.compile(rf"(?<![\w-])--(?=[\w-]{{0,40}}{_SECRET_NAME})[\w-]{{1,80}}(?=\s)", re.I)
_TAGGED = re.compile(rf"<(?=[\w:.-]{{0,40}}{_SECRET_NAME})[\w:.-]{{1,80}}>([^<\n]+)</", re.I)
# a number and a slash after the host are a port and a path
_IN_URL = re.compile(r"://[^\s/:@\"'`<>]*:([^\s/\"'`<>]+(?=@)|(?!\d{1,5}/)(?:(?!://)[^\s\"'`<>])+?(?=@))")
_LOGIN = re.compile(r"(?<![\w-])(?:-u|--user)[ =]+[\"']?[\w.@-]+:([^\s\"'`]+)")
_URL_USER = re.compile(r"(?:://[^\s/:@]*|(?<![\w-])(?:-u|--user)[ =]+[\"']?[\w.@-]+):$")
# values that only refer to a secret: variables, templates, calls, masks
_REFERENCE = re.compile(r"\$|%[\w(]|\{.*\}?$|<.*>?$|\[.*\]?$|[A-Za-z_][\w.]*[(\[]|[a-z_]\w*(?:\.[a-z_]\w*)+$|(\W|[xX0])\1*$")
_PLACEHOLDER = re.compile("changeme|default|empty|enter|example|false|field|forgot|hidden|input|invalid|missing|must|none|null|number|optional|passw(?:or)?d|"
                          "placeholder|required|reset|secret|str(?:ing)?|text|token|true|type|undefined|user|value|your|bool|int|nil|key|name")

# words that stand next to secrets, and words that stand next to harmless tokens of the same look
SECRET_WORDS = ("api", "auth", "bearer", "client", "credential", "key", "passwd", "password", "private", "pwd", "secret", "token")
HARMLESS_WORDS = ("build", "checksum", "commit", "digest", "example", "file", "hash", "id", "image", "md5", "order", "phone", "revision",
                  "sha1", "sha256", "uuid", "version")
# common parts of names, to tell readable tokens from random ones
COMMON_WORDS = ("account", "admin", "app", "archive", "backup", "build", "cache", "client", "code", "config", "content", "data", "date", "default",
                "demo", "device", "document", "download", "example", "export", "field", "file", "final", "global", "group", "header", "html",
                "image", "index", "info", "input", "item", "john", "json", "key", "letter", "level", "license", "list", "local", "mail", "main",
                "manager", "media", "message", "model", "module", "name", "network", "note", "number", "object", "order", "output", "package",
                "page", "password", "path", "photo", "place", "plugin", "private", "product", "profile", "project", "public", "query", "record",
                "release", "report", "request", "resource", "response", "result", "sample", "script", "secret", "server", "service", "session",
                "setting", "source", "static", "status", "storage", "style", "summary", "system", "table", "template", "test", "text", "time",
                "title", "token", "update", "upload", "user", "value", "version", "video", "view", "web", "window", "your")
_COMMON = re.compile("|".join(sorted(COMMON_WORDS, key=len, reverse=True)))


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def features(text: str, start: int, end: int) -> list[float]:
    """What the forest sees of the token at ``text[start:end]``."""
    token = text[start : min(end, start + 256)]  # enough to judge by
    n, kinds, counts = len(token), [_kind(c) for c in token], Counter(token)
    before, after = text[max(0, start - 40) : start], text[end : end + 20]
    near = set(re.findall(r"[a-z0-9]+", re.sub(r"[_-]", " ", before.lower()))[-4:])
    return [
        float(end - start),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        kinds.count(1) / n, kinds.count(2) / n, kinds.count(3) / n,
        -sum(c / n * math.log2(c / n) for c in counts.values()),
        float(all(c in string.hexdigits for c in token)),
        sum(len(m) for m in _COMMON.findall(token.lower())) / n,
        float("/" in token[:-2] or "." in token or before.endswith(("/", "\\", "@")) or after.startswith(("/", "\\", "@"))),
        float(bool(_ASSIGNED.search(before))),
        float(any(w.startswith(SECRET_WORDS) or w.endswith(SECRET_WORDS) for w in near)),
        float(any(w in HARMLESS_WORDS for w in near)),
        float(bool(_STRONG.search(text[max(0, start - 100) : start]))),
        float(bool(_URL_USER.search(text[max(0, start - 100) : start]))),
        float(before.endswith(("\"", "'", "`"))),
        float(bool(_REFERENCE.match(token))),
        sum(len(m[0]) for m in _PLACEHOLDER.finditer(token.lower())) / n,
        sum(map(str.isspace, token)) / n,
        float(len(set(kinds))),
    ]


def assigned_values(text: str) -> set[tuple[int, int]]:
    """(start, end) of values of any length and alphabet that a secret's name or a URL's user name precedes.

    A value in quotes ends with them. Any other ends at white space, a quote, a tag or the next assignment,
    less the punctuation after it.
    """
    out = {m.span(1) for pattern in (_TAGGED, _IN_URL, _LOGIN) for m in pattern.finditer(text)}
    settled = {start for start, _ in out}
    signs = [m.end() for m in _SIGN.finditer(text) if m.end() not in settled and _NAMED.search(text[max(0, m.start() - 100) : m.start()])]
    plain_end = 0
    for at in sorted(signs + [m.end() for m in _OPTION.finditer(text)]):
        if quoted := _QUOTED.match(text, at):
            out.add(quoted.span(2))
        elif plain := _PLAIN.match(text, at):
            start = plain.end()
            if start >= plain_end:
                plain_end = _PLAIN_END.search(text, start).start()
            end = plain_end
            while end > max(start, plain_end - 8) and (text[end - 1] in ".,;" or text[end - 1] in ")]}" and text.find("([{"[")]}".index(text[end - 1])], start, end) < 0):
                end -= 1
            if end > start:
                out.add((start, end))
    return out


def candidates(text: str) -> list[tuple[int, int]]:
    """(start, end) of all that could be secret, in order; a token inside a longer value counts too.

    These are the assigned values, and tokens of 16 characters or more that hold a digit or are assigned to a name.
    Full stops after a token aren't part of it.
    """
    tokens = {(m.start(), m.start() + len(m[0].rstrip("."))) for m in _CANDIDATE.finditer(text)
              if any(map(str.isdigit, m[0])) or _ASSIGNED.search(text, max(0, m.start() - 8), m.start())}
    return sorted({(a, b) for a, b in tokens if b - a >= 16} | assigned_values(text))


def _assigned_finding(rng: random.Random, secret: int) -> tuple[str, str, str]:
    """(before, value, after): a made-up password, or a harmless value where one could stand."""
    pick = lambda letters, a, b: "".join(rng.choices(letters, k=rng.randint(a, b)))
    signs, lower, alphanumeric = "!@#$%^*_-+?~|", string.ascii_lowercase, string.ascii_letters + string.digits
    word = lambda: rng.choice(COMMON_WORDS) if rng.random() < 0.3 else pick(lower, 3, 9)
    strong = rng.choice(("password", "passwd", "pwd", "secret", "db_password", "DB_PASS", "user_pwd", "adminPassword", "client_secret", "credential"))
    weak = rng.choice(("key", "api", "client", "token", "auth", "private", "primary_key", "api_version", "token_type"))
    name = strong if secret or rng.random() < 0.5 else weak
    quoted = ((f"{name} = \"", "\""), (f"{name}='", "'"), (f"\"{name}\": \"", "\""))
    plain = ((f"{name}=", ""), (f"{name}: ", ""), (f"--{name} ", ""))
    url = ((f"{rng.choice(('postgres', 'https', 'mysql', 'redis'))}://{pick(lower, 3, 8)}:", f"@{pick(lower, 3, 9)}.{pick(lower, 2, 3)}/{pick(lower, 2, 6)}"),)
    if secret:
        places, value = rng.choice((quoted, plain, url)), rng.choice((
            lambda: word().capitalize() + pick(string.digits, 1, 4) + pick(signs, 0, 2), lambda: word() + pick(string.digits, 1, 4),
            lambda: pick(string.ascii_letters, 1, 1) + pick(alphanumeric + signs, 5, 20), lambda: word() + pick(signs, 1, 1) + word() + pick(string.digits, 0, 3),
            lambda: pick(alphanumeric, 6, 15), lambda: pick("абвгдежзиклмнопрст", 4, 8) + pick(string.digits, 1, 4)))()
        if rng.random() < 0.15:
            places, value = rng.choice((quoted, url)), pick(lower, 5, 10)
    else:
        variable = "_".join((rng.choice(("db", "user", "my", "app")), name.lower()))
        places, value = rng.choice((
            lambda: (quoted + plain, rng.choice(("string", "required", "changeme", "your_password", "password", "none", "null", "true", "false", "example", "secret", "text"))),
            lambda: (quoted + plain + url, rng.choice((f"${{{variable.upper()}}}", f"${variable}", f"<{variable}>", f"{{{variable}}}", f"{{{{{variable}}}}}", "%s", "x" * rng.randint(3, 12), "*" * rng.randint(3, 12)))),
            lambda: (plain, rng.choice((f"self.{variable}", f"get_{variable}()", f"os.getenv({variable})", f"args.{name.lower()}", variable))),
            lambda: (plain, word()), lambda: (quoted, " ".join(word() for _ in range(rng.randint(3, 8)))),
            lambda: (url, rng.choice(("password", "pass", "secret", "your_password"))),
            lambda: (quoted + plain, rng.choice(("str", "None", "True", "False", "int", "Required", "NULL", "String")))))()
        if name == weak and rng.random() < 0.6:
            places, value = quoted + plain, rng.choice((word(), f"{word()}_{word()}", str(rng.randint(0, 9999)), f"v{rng.randint(1, 9)}", f"{word()}{rng.randint(1, 9)}", word().capitalize()))
    before, after = rng.choice(places)
    return before, value, after


def labelled_findings(n: int = 3000, seed: int = 5) -> list[tuple[str, int, int, int]]:
    """(text, start, end, label): made-up tokens in typical surroundings, label 1 for secrets.

    Half of them are random keys next to words for secrets, and passwords. The others are digests, identifiers,
    numbers, paths, placeholders, readable names, and what else is assigned to a secret's name.
    """
    rng = random.Random(seed)
    pick = lambda letters, a, b: "".join(rng.choices(letters, k=rng.randint(a, b)))
    filler = lambda: " ".join(pick(string.ascii_lowercase, 2, 9) for _ in range(rng.randint(1, 5)))
    name = lambda: "_".join(rng.choices(COMMON_WORDS, k=rng.randint(3, 5)))
    hexadecimal, alphanumeric = "0123456789abcdef", string.ascii_letters + string.digits
    out = []
    for i in range(n):
        secret = i % 2
        if i % 4 > 1:
            before, token, after = _assigned_finding(rng, secret)
            text = f"{filler()} {before}"
            out.append((f"{text}{token}{after} {filler()}", len(text), len(text) + len(token), secret))
            continue
        if secret:
            word = rng.choice(SECRET_WORDS)
            token = rng.choice((lambda: pick(hexadecimal, 32, 64), lambda: pick(alphanumeric, 20, 60), lambda: pick(alphanumeric + "_-", 24, 48),
                                lambda: pick(string.ascii_uppercase + string.digits, 16, 24), lambda: pick(alphanumeric + "+/", 32, 88) + rng.choice(("", "=", "==")),
                                lambda: ".".join(pick(alphanumeric + "_-", 16, 60) for _ in range(rng.randint(2, 3)))))()
            before = rng.choice((f"{word} = \"", f"{word}: ", f"{word}=", f"my_{word} = '", f"{word} "))
        else:
            word = rng.choice(HARMLESS_WORDS)
            before, token = rng.choice((
                lambda: (f"{word} ", pick(hexadecimal, 32, 64)), lambda: (f"{word}: ", pick(hexadecimal, 40, 40)), lambda: (f"{word} = \"", str(uuid.UUID(int=rng.getrandbits(128)))),
                lambda: ("", pick(string.digits, 16, 19)), lambda: (f"{word} ", pick(string.digits, 16, 22)), lambda: ("/", "/".join(name() for _ in range(2)) + str(rng.randint(1, 99))),
                lambda: (f"{rng.choice(SECRET_WORDS)} = \"", "your_" + name()), lambda: ("", name() + f"_{rng.randint(1, 2030)}"), lambda: ("", name() + f".v{rng.randint(1, 9)}.txt"),
                lambda: ("/", "/".join(pick(string.ascii_lowercase, 3, 9).capitalize() if rng.random() < 0.3 else pick(string.ascii_lowercase, 2, 9) for _ in range(4)) + f"{rng.randint(1, 99)}.txt"),
                lambda: (f"{rng.choice(SECRET_WORDS)}: ", "/".join(pick(string.ascii_lowercase, 4, 9) for _ in range(4)) + f"/{rng.randint(1, 99)}.pem"),
                lambda: ("", ".".join(pick(string.ascii_lowercase, 4, 9) for _ in range(3)) + f"{rng.randint(1, 99)}.org"),
                lambda: (f"{word}=", name()), lambda: (f"{rng.choice(SECRET_WORDS)}=", rng.choice("x*0-") * rng.randint(16, 40))))()
        if rng.random() < 0.2:
            before, token = before.upper(), token.upper()
        text = f"{filler()} {before}"
        out.append((f"{text}{token}{'\"' if before.endswith('\"') else ''} {filler()}", len(text), len(text) + len(token), secret))
    return out


def train(spark: SparkSession, findings: list[tuple[str, int, int, int]] | None = None, trees: int = 40, depth: int = 7):
    """A forest fitted to labelled findings, by default those of ``labelled_findings``."""
    rows = [(features(t, a, b), float(y)) for t, a, b, y in findings or labelled_findings()]
    frame = spark.createDataFrame(rows, "features array<double>, label double").select(array_to_vector("features").alias("features"), "label")
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=3).fit(frame)


def find_secrets(docs: DataFrame, model: PipelineModel | None = None, id_col: str = "doc_id", text_col: str = "text", least_probability: float = 0.5) -> DataFrame:
    """(id, row, start, length, probability): where each whole text holds a secret.

    ``start`` counts characters from 0, and ``row`` is a hash of id and text that ``redact`` uses. A token inside
    a longer secret is listed too. Null and empty texts hold none. Rows may repeat or lack an id; each is searched.
    """
    model = model or train(docs.sparkSession)

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [(i, a, b - a, features(text, a, b)) for i, text in enumerate(as_texts(batch.column(2))) for a, b in candidates(text)]
        owner, start, length, seen = zip(*found) if found else ((), (), (), ())
        owner = pa.array(owner, pa.int64())
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(start, pa.int32()), pa.array(length, pa.int32()), pa.array(seen, pa.list_(pa.float64()))],
            ["id", "row", "start", "length", "features"])

    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    found = map_batches(source, search, f"id {source.schema['id'].dataType.simpleString()}, row bigint, start int, length int, features array<double>")
    judged = model.transform(found.withColumn("features", array_to_vector("features")))
    return judged.select(F.col("id").alias(id_col), "row", "start", "length", vector_to_array("probability")[1].alias("probability")).where(F.col("probability") >= least_probability)


def redact(docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found secret replaced by ``mark``, overlapping ones by a single one; all rows and columns stay."""
    row, spans = unused_name(docs, "secret_row"), unused_name(docs, "secret_spans")
    found = findings.groupBy(F.col("row").alias(row)).agg(F.sort_array(F.collect_set(F.struct("start", (-F.col("length")).alias("less")))).alias(spans))
    text = F.col(f"`{text_col}`")
    upto = lambda done, end: F.substring(text, done + 1, end - done)
    clean = F.aggregate(
        spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("done")),
        lambda t, s: F.struct(F.when(s["start"] < t["done"], t["out"]).otherwise(F.concat(t["out"], upto(t["done"], s["start"]), F.lit(mark))).alias("out"),
                              F.greatest(t["done"], s["start"] - s["less"]).alias("done")),
        lambda t: F.concat(t["out"], upto(t["done"], F.length(text))))
    joined = docs.join(found, F.xxhash64(id_col, text_col) == F.col(row), "left")
    return joined.select(*(F.when(F.col(spans).isNull(), text).otherwise(clean).alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns))
