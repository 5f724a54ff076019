"""Operators on texts, against plain Python over small made-up corpora."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from paystar.llm import decontamination, language_id, near_duplicates, packing, repeated_bytes, secrets, sharding, token_count, token_files
from paystar.llm.merging import PairRanks

SCHEMA = "doc_id bigint, text string, lang string, shard int, id string"


def words(rng, n, vocabulary=3000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def corpus(spark, texts, langs=None):
    """Documents with two more columns whose names operators might use themselves."""
    rows = [(i, t, (langs or ["xx"] * len(texts))[i], 99, f"z{i}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts: null, empty, white space only, repeated, very short, very long, other scripts."""
    rng = random.Random(1)
    base = words(rng, 120)
    long = " ".join(words(rng, 40_000))
    return [None, "", "   ", " ".join(base), " ".join(base), " ".join(base[:60] + ["changed"] + base[61:]), "one two", "one two", "one two three four five",
            long, long[:5000] + " end", "日本語 текст ελληνικά", "a  b \n\n c", "x" * 3000, " ".join(["same line here"] * 300), "<s> </s> <|endoftext|> x"]


def test_near_duplicates_match_all_pairs(spark, odd_texts):
    rng = random.Random(2)
    texts = list(odd_texts)
    for _ in range(12):
        base = words(rng, 80)
        for n_changed in (0, 1, 2, 3, 6):
            copy = list(base)
            for place in rng.sample(range(80), n_changed):
                copy[place] = "other"
            texts.append(" ".join(copy).replace("w", "W"))

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    for block in (1_000_000, 400):  # with small blocks, groups are compared block by block
        got = near_duplicates.near_duplicates(corpus(spark, texts), block_shingles=block).collect()
        assert sorted(map(tuple, got)) == [(i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)]


def test_keys_are_formed_only_from_parts_that_documents_share(spark):
    rng = random.Random(21)
    base = words(rng, 80)
    texts = [" ".join(base), " ".join(base + ["more"])] + [" ".join(words(rng, 80)) for _ in range(20)]  # made up; only the first two are alike
    sets = near_duplicates._signatures(corpus(spark, texts).select("doc_id", "text"), 12, 3).withColumnRenamed("id", "vertex")
    shared = near_duplicates._shared_parts(sets).collect()
    assert {r.vertex for r in shared} == {0, 1}
    assert all(r.left and r.right and len(r.left) <= 12 for r in shared)
    assert [tuple(r) for r in near_duplicates._candidate_edges(sets).collect()] == [(1, 0)]


def test_repeated_bytes_match_all_windows(spark, odd_texts):
    rng = random.Random(3)
    passage = " ".join(words(rng, 200))
    texts = [t if t is None or len(t) < 6000 else t[:6000] for t in odd_texts]
    texts += [" ".join(words(rng, 30)) + passage[rng.randrange(200) : rng.randrange(500, 1100)] + " ".join(words(rng, 30)) for _ in range(20)]
    data, seen = [(t or "").encode() for t in texts], {}
    for d in data:
        for i in range(len(d) - 399):
            seen[d[i : i + 400]] = seen.get(d[i : i + 400], 0) + 1
    want = []
    for k, d in enumerate(data):
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - 399):
            if seen[d[i : i + 400]] > 1:
                gone[i + 1 : i + 401] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~gone[1:-1]])
        want.append((k, len(d), int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    for most in (20_000, 2):  # with a small limit, crowded grams take the way through counted windows
        rows = repeated_bytes.remove_repeated_bytes(corpus(spark, texts), most_segments=most).collect()
        assert sorted((*r[:4], hashlib.sha256(bytes(r[4])).hexdigest()) for r in rows) == want


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    syllables = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["ção", "lh", "qu", "es"]}
    make = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(60))
    langs = [rng.choice("abc") * 2 for _ in range(90)]
    docs = corpus(spark, [make(x) for x in langs], langs)
    model = language_id.fit(docs.where("doc_id < 45").unionByName(docs.where("doc_id < 3").selectExpr("doc_id", "text", "null as lang", "shard", "id")))
    got = {r.doc_id: r for r in language_id.predict(docs, model).collect()}
    assert all(got[i].lang_pred == langs[i] and 0 < got[i].score <= 1 for i in range(45, 90))
    odd = language_id.predict(corpus(spark, [None, "", "12 34 !", "ka"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd] == ["und", "und", "und", "aa"]
    nothing = language_id.fit(docs.limit(0))
    assert {r.lang_pred for r in language_id.predict(docs.limit(3), nothing).collect()} == {"und"}


def test_automaton_accepts_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 3, 1, 2, 1]
    step = language_id.suffix_automaton(text)

    def accepts(part):
        state = 0
        for c in part:
            if c not in step[state]:
                return False
            state = step[state][c]
        return True

    inside = {tuple(text[i:j]) for i in range(len(text)) for j in range(i, len(text) + 1)}
    rng = random.Random(5)
    tried = [tuple(rng.choices([1, 2, 3], k=rng.randint(1, 5))) for _ in range(500)]
    assert all(accepts(p) == (p in inside) for p in tried + list(inside))


def test_shards_are_exact_and_gapless(spark, odd_texts):
    docs = corpus(spark, odd_texts * 9)
    got = sharding.shuffle_into_shards(docs, n_shards=7).toPandas()
    assert set(got.columns) == {"doc_id", "text", "lang", "id", "shard", "slot"} and sorted(got.doc_id) == list(range(144))
    sizes = got.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert sorted(sizes["count"]) == [20] * 3 + [21] * 4 and (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    assert sharding.shuffle_into_shards(docs.limit(0)).count() == 0


def test_hypergeometric_counts_follow_the_distribution(spark):
    from math import comb

    from pyspark.sql import functions as F

    n = 20_000
    draw = sharding.hypergeometric(F.lit(30), F.lit(12), F.lit(10), (F.col("id") + 0.5) / n)
    got = {r[0]: r[1] / n for r in spark.range(n).select(draw.alias("x")).groupBy("x").count().collect()}
    assert all(abs(got.get(k, 0) - comb(12, k) * comb(18, 10 - k) / comb(30, 10)) < 2e-4 for k in range(11))


def test_token_counts_equal_the_library(spark, odd_texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(8)
    unspaced = ["".join(rng.choices(letters, k=60_000)) for letters in ("的一是不了在人有我他这中大来上国", "abcdefghijklmnopqrstuvwxyzABCDEFGH0123456789+/", ["the", "house", "of", "ing"])]
    texts = odd_texts + unspaced + [" " * k + "b" + " " * k for k in range(45)] + ["▁ ▁▁x", "é́😀", "a" * 500]
    got = token_count.token_counts(corpus(spark, texts), path, limit=50).orderBy("doc_id").collect()
    want = [len(library.encode(t or "")) for t in texts]
    assert [r.n_tokens for r in got] == want and [r.over_limit for r in got] == [n > 50 for n in want]


def test_merges_go_from_the_left_on_ties():
    # symbols 0 and 1; 00 becomes 2 at rank 0, and 20 becomes 3 at rank 1
    pairs = PairRanks(np.array([0, 2]), np.array([0, 0]), np.array([0, 1]), np.array([2, 3]), 4)
    symbols, owner = pairs.merge(np.array([0, 0, 0, 1, 0, 0, 1]), np.array([0, 0, 0, 0, 2, 2, 2]))
    assert symbols.tolist() == [3, 1, 2, 1] and owner.tolist() == [0, 0, 2, 2]


def _ids(name, texts, end):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [np.array(library.encode(t or "", add_special_tokens=False).ids + [end], "<u4") for t in texts]


def test_packing_places_every_id_once(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    want = _ids("word_bpe_49k.json", odd_texts, 1)
    rows = packing.pack(corpus(spark, odd_texts), path, length=256).orderBy("sequence_id", "offset").collect()
    at = 0
    for r in rows:
        assert r.sequence_id * 256 + r.offset == at and r.offset + r.length <= 256
        assert bytes(r.ids) == want[r.doc_id][r.start : r.start + r.length].tobytes() and r.doc_tokens == len(want[r.doc_id])
        at += r.length
    assert at == sum(map(len, want))


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_token_files_round_trip(spark, odd_texts, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(corpus(spark, odd_texts), path, scratch, block_tokens=2000)
    want, start = _ids("byte_bpe_50k.json", odd_texts, 0), 0
    for r, ids in zip(token_files.read_token_files(spark, scratch).orderBy("id").collect(), want):
        assert (r.start, r.n_tokens, bytes(r.ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)


def test_decoding_starts_at_any_checkpoint():
    ids = np.minimum(np.random.default_rng(6).zipf(1.3, 600_000), 999)
    coder = token_files.RangeCoder(np.bincount(ids, minlength=1000))
    words_, states, positions = coder.encode(ids)
    assert len(positions) == 3
    for k in range(3):
        assert (coder.decode(words_, states, positions, len(ids), k) == ids[k * 256 * 1024 :]).all()


def test_benchmark_copies_are_found(spark, odd_texts):
    rng = random.Random(7)
    items = [" ".join(words(rng, n)) for n in (20, 35, 60)] + [None, "too short", ""]
    around = lambda text: " ".join(words(rng, 50)) + " " + text + " " + " ".join(words(rng, 50))
    near = items[2].split()
    near[30] = "changed"
    far = items[2].split()
    far[10] = far[20] = far[30] = far[40] = far[50] = "changed"
    texts = odd_texts + [around(items[0].upper()), around(items[1].replace(" ", " - ")), around(" ".join(near)), around(" ".join(far)), around("")]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.contaminated(corpus(spark, texts), benchmark, shingles_at_once=40).collect()}
    n = len(odd_texts)
    assert set(got) == {(n, 0), (n + 1, 1), (n + 2, 2)}
    assert got[n, 0].similarity == 1 and got[n, 0].first_word == 50 and abs(got[n + 2, 2].similarity - 51 / 61) < 1e-9


def test_edited_benchmark_copies_are_found(spark):
    """Copies with one to five words changed, added or left out, against the best window of all."""
    rng = random.Random(21)
    items = [words(rng, rng.randint(40, 260)) for _ in range(30)]
    texts = []
    for item in items:
        for n_edits in range(1, 6):
            copy = list(item)
            for place in sorted(rng.sample(range(len(item)), n_edits), reverse=True):
                copy[place : place + 1] = rng.choice([["changed"], [], [copy[place], "added"]])
            texts.append(words(rng, 30) + copy + words(rng, 30))

    def similarity(window, item):
        a, b = (Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in (window, item))
        return (a & b).total() / (a | b).total()

    expected = {(d, d // 5) for d, t in enumerate(texts)
                if max(similarity(t[k : k + len(items[d // 5])], items[d // 5]) for k in range(len(t) - len(items[d // 5]) + 1)) >= 0.75}
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(corpus(spark, [" ".join(t) for t in texts]), benchmark).collect()}
    assert len(expected) > 80 and got <= expected
    assert len(got) >= 0.9 * len(expected)


def test_secrets_are_told_from_lookalikes(spark):
    findings = secrets.labelled_findings(900, seed=11)  # made-up tokens, not those of the training
    docs = corpus(spark, [t for t, *_ in findings] + [None, ""])
    found = secrets.find_secrets(docs)
    at = {(r.doc_id, r.start) for r in found.collect()}
    right = sum(((i, a) in at) == bool(y) for i, (_, a, _, y) in enumerate(findings))
    assert right / len(findings) > 0.95
    clean = {r.doc_id: r for r in secrets.redact(docs, found).collect()}
    assert len(clean) == len(findings) + 2 and clean[len(findings)].text is None and clean[0].id == "z0"
    for i, (text, a, b, _) in enumerate(findings):
        assert clean[i].text == (text[:a] + "[secret]" + text[b:] if (i, a) in at else text)


def test_short_passwords_are_found_and_placeholders_stay(spark):
    secret = [  # made up for the test: text before the password, the password, text after it
        ('password = "', "Summer2024!", '"'), ("db_password=", "S3cr3t#pass", " host=db"), ("see postgres://admin:", "pa55word", "@host/db"),
        ('{"user": "eva", "password": "', "hunter2", '"}'), ("PWD='", "Tr0ub4dor&3", "'"), ("mysql://root:", "p@ss#1word", "@db.local/x"),
        ("run --password ", "Blue42moon", " now"), ("<password>", "x9!kkw2", "</password>"), ("passwd: ", "пароль77", ", then log in"),
        ("mot de passe : ", "Soleil2024!", ""), ("contraseña: ", "Verano2024!", ""), ("Kennwort: ", "Sommer2024!", ""), ("curl -u admin:", "Blue42moon!", " http://host"),
    ]
    harmless = ['password: string', 'password = "${DB_PASSWORD}"', "token = get_token()", "The key: patience", "https://host:8080/a@b", "password: required",
                'key = "name"', "password=self.password", "api: v2", 'password: "Please enter your new password"']
    docs = corpus(spark, [a + b + c for a, b, c in secret] + harmless).selectExpr("*", "1 as secret_row", "2 as SECRET_SPANS", "3 as row")
    got = {r.doc_id: r.text for r in secrets.redact(docs, secrets.find_secrets(docs)).collect()}
    assert [got[i] for i in range(len(secret))] == [a + "[secret]" + c for a, _, c in secret]
    assert [got[len(secret) + i] for i in range(len(harmless))] == harmless


def test_keys_with_slashes_and_full_stops_are_found(spark):
    rng = random.Random(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    pick = lambda n, more="": "".join(rng.choices(letters + more, k=n))
    encoded = lambda text: base64.urlsafe_b64encode(text.encode()).decode().rstrip("=")
    secret = []
    for _ in range(20):  # made up for the test, in the formats of web tokens, cloud and mail services
        claims = f'{{"sub":"{rng.randrange(10**9)}","name":"Eva","iat":{rng.randrange(10**9)}}}'
        secret += [("Authorization: Bearer ", encoded('{"alg":"HS256","typ":"JWT"}') + "." + encoded(claims) + "." + pick(43, "_-"), ""),
                   ("aws_secret_access_key = ", pick(18) + "/" + pick(10) + "+" + pick(10), ""), ("AccountKey=", pick(40) + "/" + pick(45) + "==", ";Suffix=net"),
                   ("MAIL_API_KEY='", f"SG.{pick(22)}.{pick(43)}", "'"), ("Your token is ", pick(40), ". Keep it.")]
    harmless = ["see /usr/share/doc/python3.11/README.txt", "key file: /etc/ssl/private/server01.pem", "from www3.library.cornell.edu.", "src/components/Dropdown/index2.tsx"]
    docs = corpus(spark, [a + b + c for a, b, c in secret] + harmless)
    got = {r.doc_id: r.text for r in secrets.redact(docs, secrets.find_secrets(docs)).collect()}
    missed = [(a + b + c, got[i]) for i, (a, b, c) in enumerate(secret) if got[i] != a + "[secret]" + c]
    assert len(missed) <= 2, missed
    assert [got[len(secret) + i] for i in range(len(harmless))] == harmless


def test_overlapping_secrets_are_replaced_once(spark):
    docs = corpus(spark, ["ab 0123456789 cd"])
    found = docs.selectExpr("doc_id", "xxhash64(doc_id, text) as row", "explode(array(struct(3, 10), struct(3, 4), struct(5, 2), struct(14, 1))) as s").select("doc_id", "row", "s.*")
    assert secrets.redact(docs, found.toDF("doc_id", "row", "start", "length")).first().text == "ab [secret] [secret]d"


def test_checksum_mismatch_fails(spark, scratch):
    from pyspark.sql import functions as F

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(corpus(spark, ["some text"]), path, scratch + "/a")
    spark.read.parquet(scratch + "/a/blocks").withColumn("checksum", F.col("checksum") + 1).write.parquet(scratch + "/b/blocks")
    spark.read.parquet(scratch + "/a/frequencies").write.parquet(scratch + "/b/frequencies")
    with pytest.raises(Exception, match="checksum"):
        token_files.read_token_files(spark, scratch + "/b").collect()
    assert zlib.crc32(b"") == 0


@pytest.mark.parametrize("operator", [
    near_duplicates.near_duplicates, repeated_bytes.remove_repeated_bytes, secrets.find_secrets,
    lambda d: packing.pack(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    lambda d: decontamination.contaminated(d, d.selectExpr("doc_id as item_id", "text")),
])
def test_empty_tables_and_null_ids(spark, operator):
    docs = corpus(spark, ["some words that repeat " * 30, None])
    assert operator(docs.limit(0)).count() == 0
    operator(docs.union(docs).selectExpr("cast(null as bigint) as doc_id", "text", "lang", "shard", "id")).collect()
