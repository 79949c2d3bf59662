"""Operators that judge or rewrite each text: archives, secrets, quality, tokens, likelihood, leaks, language."""

from __future__ import annotations

import base64
import hashlib
import json
import math
import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from ladle.llm import bpe, context_tree, decontaminate, jobs, language, quality, secret_scan, warc
from tests.llm.conftest import SCHEMA, rows_of, sentence


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c\n", "long" * 30_000), (4, "", None), (5, "u", "")]
    pages += [(3, "http://c\n", "long" * 30_000), (None, "u", "<p>é</p>"), (None, "v", "alone")]
    df = spark.createDataFrame([(*page, 0) for page in pages], "page_id long, url string, html string, digest int")
    found = warc.payloads(warc.reassemble(warc.read_records(warc.write_archives(df.repartition(3), f"file://{tmp_path}"))))
    roles = [("revisit", 2), ("response", None), ("response", None), ("revisit", 5), ("response", None)]
    roles += [("response", None), ("revisit", 2), ("response", None)]
    data = [(page[2] or "").encode() for page in pages]
    digests = [base64.b32encode(hashlib.sha1(d).digest()).decode() for d in data]
    expected = Counter((p[0], len(d), h, *r) for p, d, h, r in zip(pages, data, digests, roles, strict=True))
    got = found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert Counter(map(tuple, got)) == expected
    assert warc.write_archives(df.limit(0), f"file://{tmp_path}/none").transform(warc.read_records).count() == 0


def test_damaged_segments(spark):
    kinds = "origin string, kind string, page_id long, url string, digest string, refers_to long, segment int, total_length long, block binary"
    part = lambda origin, number, total, block: (origin, "response", 1, None, None, None, number, total, block)
    whole = [part("a", 2, 4, b"cd"), part("a", 1, None, b"ab")]
    missing, short = [part("b", 1, None, b"ab"), part("b", 3, 4, b"cd")], [part("c", 1, None, b"ab"), part("c", 2, 5, b"cd")]
    blocks = warc.reassemble(spark.createDataFrame(whole + missing + short, kinds)).select("block").collect()
    assert sorted((r.block or b"" for r in blocks), key=len) == [b"", b"", b"abcd"]
    assert warc.unchunked(b"3;x=1\r\nabc\r\n0\r\n\r\n") == b"abc" and warc.unchunked(b"5\r\nabc\r\n0\r\n\r\n") is None


def test_secrets():
    # The credentials below are made up for the test.
    encode = lambda part: base64.urlsafe_b64encode(json.dumps(part).encode()).decode().rstrip("=")
    token = f"{encode({'alg': 'none', 'typ': 'JWT'})}.{encode({'sub': 'x'})}.c2ln"
    fake = f"{encode({'typ': 'JWT'})}.{encode({'sub': 'x'})}.c2ln"
    number = lambda size: b"\x02" + bytes([size]) + b"\x11" * size
    body = b"\x02\x01\x00" + number(60) + number(3) + number(60) + number(30) + number(30)
    key = base64.b64encode(b"\x30\x81" + bytes([len(body)]) + body).decode()
    text = f'é Password: "abcdefgh" secret=short token: token: abcdefgh AKIA{"A" * 12} AKIA{"A" * 11} {"0f" * 16} {token} {fake} {key} {key[:-8]}'
    found = secret_scan.find_secrets(text)
    expected = [("assign", 'Password: "abcdefgh'), ("access", "AKIA" + "A" * 12), ("hex", "0f" * 16), ("signed_token", token), ("private_key", key)]
    assert [(kind, text[a:b]) for kind, a, b in found] == expected


def test_private_keys_over_lines():
    # The keys below are made up for the test.
    number = lambda size: b"\x02\x82" + size.to_bytes(2) + b"\x11" * size
    for size in range(200, 260):
        body = b"\x02\x01\x00" + b"".join(map(number, (size, 3, size, 90, 90, 90)))
        data = b"\x30\x82" + len(body).to_bytes(2) + body
        packed = base64.b64encode(data).decode()
        for end in ("\n", "\r\n"):
            key = end.join(packed[i : i + 64] for i in range(0, len(packed), 64))
            text = f"-----BEGIN RSA PRIVATE KEY-----{end}{key}{end}-----END RSA PRIVATE KEY-----{end}"
            assert [text[a:b] for _, a, b in secret_scan.find_secrets(text)] == [key]
        for key in (packed.rstrip("="), data.hex()):
            text = f"{'Q' * 70}\n{key}\nword and {key}\n{key}\n"
            found = [text[a:b] for kind, a, b in secret_scan.find_secrets(text) if kind == "private_key"]
            assert found == [key] * 3
    strings = b"".join(len(part).to_bytes(4) + part for part in (b"none", b"none", b""))
    data = b"openssh-key-v1\0" + strings + (1).to_bytes(4) + (51).to_bytes(4) + b"p" * 51 + (136).to_bytes(4) + b"k" * 136
    packed = base64.b64encode(data).decode().rstrip("=")
    assert [(a, b) for _, a, b in secret_scan.find_secrets(f"{packed}\nword")] == [(0, len(packed))]


def made_up_key(size: int) -> bytes:
    """Bytes with the structure of a private key, made up for the tests."""
    number = lambda size: b"\x02\x82" + size.to_bytes(2) + b"\x11" * size
    body = b"\x02\x01\x00" + b"".join(map(number, (size, 3, size, 90, 90, 90)))
    return b"\x30\x82" + len(body).to_bytes(2) + body


def test_private_keys_in_other_layouts():
    packed = base64.b64encode(made_up_key(211)).decode()
    lines = [packed[i : i + 64] for i in range(0, len(packed), 64)]
    opening, closing = "-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----"
    for between in ("\\n", "\\r\\n", "\\\\n", "\n    ", "\r\n\t", "\n> ", "\n> > "):
        text = f'{{"key": "{between.join([opening, *lines, closing])}"}}'
        found = [text[a:b] for kind, a, b in secret_scan.find_secrets(text) if kind == "private_key"]
        assert found == [between.join(lines)]
    again = base64.b64encode("\n".join([opening, *lines, closing, ""]).encode()).decode()
    for whole in (again, "\n  ".join(again[i : i + 76] for i in range(0, len(again), 76))):
        text = f"tls.key: {whole}\nnext: 1"
        assert [text[a:b] for kind, a, b in secret_scan.find_secrets(text)] == [whole]
    harmless = base64.b64encode("\n".join([opening, "QUJD" * 16, closing]).encode()).decode()
    assert secret_scan.find_secrets(f"{harmless} {again[:200]}") == []


def test_long_texts_of_key_openings():
    """Lines that could each begin a key take time in proportion to their number."""
    openings = [b"\x30\x83\x03\x00\x00\x02\x01\x00\x04\x83\x01\x00\x00", b"\x30\x83\x03\x00\x00" + b"\x02\x01\x00" * 13, b"-----BEGIN PRIVATE KEY-----"]
    for opening in openings:
        for line in (base64.b64encode(opening.ljust(48, b"\0")).decode(), opening.ljust(32, b"\0").hex()[:64]):
            started = time.process_time()
            secret_scan.find_secrets(f"{line}\n" * 50_000)
            assert time.process_time() - started < 20


def plain_scan(text: str) -> list[tuple[str, int, int]]:
    """Patterned findings, looked for one character after another."""
    letters, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    value = set(letters + letters.lower() + digits + "+/_.=-")
    run = lambda at, allowed: next((i for i in range(at, len(text)) if text[i] not in allowed), len(text))
    quoted = lambda at: at + (text[at : at + 1] in ("'", '"') and at < len(text))
    found, done = [], dict.fromkeys(secret_scan.PATTERN_KINDS, 0)
    for start in range(len(text)):
        ends = {"access": run(start + 4, letters + digits) if text.startswith("AKIA", start) else 0, "hex": run(start, digits + "abcdef"), "assign": 0}
        names = [n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if text[start : start + len(n)].lower() == n]
        least = {"access": 16, "hex": 32, "assign": 0}
        if names:
            at = run(quoted(start + len(names[0])), " ")
            if text[at : at + 1] in (":", "=") and at < len(text):
                first = quoted(run(at + 1, " "))
                ends["assign"], least["assign"] = run(first, value), first - start + 8
                if ends["assign"] == first:
                    ends["assign"] = 0
        for kind, end in ends.items():
            if start >= done[kind] and end > start and (kind != "access" or end > start + 4):
                done[kind] = end
                found += [(kind, start, end)] if end - start >= least[kind] else []
    order = secret_scan.PATTERN_KINDS.index
    return sorted(found, key=lambda span: (span[1], order(span[0])))


def test_patterns_against_a_plain_scan():
    # The credentials below are made up for the test.
    rng = random.Random(9)
    parts = ["password", "Passwd", "SECRET", "token", "api_key", "ApiKey", ":", "=", " ", "  ", '"', "'", "AKIA", "A1B2C3D4E5F6", "abcdef01" * 4, "0f", "xyz", "é", "\n", "=="]
    for _ in range(3_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 25)))
        assert [s for s in secret_scan.find_secrets(text) if s[0] in secret_scan.PATTERN_KINDS] == plain_scan(text), text


def test_secrets_of_odd_rows(docs, no_docs, odd_texts):
    found = secret_scan.scan(docs).collect()
    assert Counter(r.doc_id for r in found) == Counter(doc_id for doc_id, _ in odd_texts)
    assert all(r.secrets == [] for r in found)
    assert secret_scan.scan(no_docs).collect() == []


def test_quality(docs, odd_texts):
    judged = quality.ledger(docs)
    for row in judged.collect():
        assert row.failed & 1 == (row.n_words < 10)
    words = "a b c d e x a b c d e y a b c d".encode()
    assert quality.measure(words + b"\n#a\n \n#a")[:6] == (18, 20, 2, 3, 1, 10)
    alone = {r.rule: (r.n_failed, r.n_only) for r in quality.ablations(judged, quality.POLICIES["v1"]).collect()}
    rows, names = judged.collect(), list(quality.RULES)
    for i, name in enumerate(names):
        assert alone[name] == (sum(r.failed >> i & 1 for r in rows), sum(r.failed == 1 << i for r in rows))


def test_tokens(docs, odd_texts):
    words = jobs.vocabulary()
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=words.ids, special_tokens={})
    found = bpe.decode(bpe.encode(docs, words), words).collect()
    got = Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), bytes(r.decoded).decode()) for r in found)
    assert got == Counter((doc_id, tuple(own.encode_ordinary(text or "")), text or "") for doc_id, text in odd_texts)
    rng = random.Random(2)
    raw = ["".join(rng.choices("ab", k=k)).encode() for k in range(2, 200)]
    raw = [word for word in raw if word not in words.ids]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in bpe.replay(words, raw)] == [own.encode_ordinary(w.decode()) for w in raw]


def test_likelihood(docs, no_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(context_tree, "FREQUENT_WORDS", 5)
    tokens = lambda text: [*(text or "").encode().lower().split(), b""]
    counts = Counter(token for doc_id, text in odd_texts if doc_id and doc_id < 40 for token in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    found = context_tree.score(docs, F.expr("0 < doc_id and doc_id < 40")).collect()
    got = Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found)
    expected = Counter()
    for doc_id, text in odd_texts:
        known = [counts[token] for token in tokens(text)]
        base = sum(math.log10((c + 1) / (total + distinct + 1)) for c in known)
        expected[doc_id, len(known), sum(c > 0 for c in known), total, round(base, 6)] += 1
    assert got == expected
    by_id = {r.doc_id: r.score for r in found}
    assert by_id[40] > 2 * by_id[61] and by_id[52] == by_id[50] < 0
    assert context_tree.score(no_docs, F.lit(True)).collect() == []


def plain_tree(texts: list[bytes], depth: int) -> dict[tuple[bytes, int, int], float]:
    """The chance of a one for each context of ``depth`` bytes and prefix of the next byte, by weighting whole paths."""
    counts, mixed, chances = defaultdict(lambda: [0, 0]), {}, {}
    for text in texts:
        data = b"\0" * depth + text + b"\0"
        for at in range(depth, len(data)):
            for size in range(depth + 1):
                for bit in range(8):
                    prefix = (1 << bit) | (data[at] >> (8 - bit))
                    counts[data[at - size : at], prefix][data[at] >> (7 - bit) & 1] += 1
    estimate = lambda zero, one: math.lgamma(zero + 0.5) + math.lgamma(one + 0.5) - math.lgamma(zero + one + 1) - math.log(math.pi)
    below = defaultdict(float)
    for context, prefix in sorted(counts, key=lambda node: -len(node[0])):
        own = estimate(*counts[context, prefix])
        if len(context) < depth:
            own = np.logaddexp(own, below[context, prefix]) - math.log(2)
        mixed[context, prefix] = own
        below[context[1:], prefix] += own if context else 0
    for context, prefix in counts:
        if len(context) == depth:
            chance, rest = 0.0, 1.0
            for size in range(depth + 1):
                node = context[depth - size :], prefix
                zero, one = counts[node]
                share = math.exp(estimate(zero, one) - math.log(2) - mixed[node]) if size < depth else 1.0
                chance, rest = chance + rest * share * (one + 0.5) / (zero + one + 1), rest * (1 - share)
            chances[context, prefix] = chance
    return chances


def test_scores_against_a_plain_tree(spark):
    texts = ["abracadabra abra", "banana été", "abba\nbanana", "", "abracadabra"]
    docs = spark.createDataFrame(rows_of(enumerate(texts)), SCHEMA)
    chances, depth = plain_tree([text.encode() for text in texts], context_tree.DEPTH), context_tree.DEPTH
    for r in context_tree.score(docs, F.lit(True)).collect():
        data, expected = b"\0" * depth + texts[r.doc_id].encode() + b"\0", 0.0
        for at in range(depth, len(data)):
            for bit in range(8):
                one = chances[data[at - depth : at], (1 << bit) | (data[at] >> (8 - bit))]
                expected += math.log10(one if data[at] >> (7 - bit) & 1 else 1 - one)
        assert math.isclose(r.score, expected, rel_tol=1e-6)


def test_commonest_rows(spark):
    counted = spark.createDataFrame([(i, n) for i, n in enumerate([0, 1, 1, 1, 2, 2, 5, 90, 1000])], "key int, n long")
    for most, kept in ((0, 0), (1, 1), (4, 3), (5, 5), (7, 5), (8, 8), (100, 8)):
        assert {r.key for r in context_tree.commonest(counted, "n", most).collect()} == set(range(9 - kept, 9))


def test_chances_of_next_bytes_sum_to_one(spark):
    rng = np.random.default_rng(0)
    contexts = [0, 1, 0x61_62_63_64_65, 0x7A_62_63_64_65, 0xFF_FF_FF_FF_FF]
    rows = [(context << 8 | byte, int(n)) for context in contexts for byte, n in enumerate(rng.poisson(0.3, 256) * (context != 1))]
    sums = Counter()
    for r in context_tree.weigh(spark.createDataFrame(rows, "key long, n long")).collect():
        sums[r.key >> 8] += 10**r.chance
    assert set(sums) == set(contexts) and np.allclose(list(sums.values()), 1)


def test_long_contexts_of_any_script_are_learned(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "FREQUENT_CELLS", 5)
    rng = random.Random(6)
    after = {"ж": "ш", "щ": "ю", "д": "я"}
    text = lambda pairs: "".join(f"{a}ъ{pairs[a]}" for a in rng.choices(list(pairs), k=300))
    texts = [text(after) for _ in range(20)] + [text(after), text(dict(zip(after, "юяш", strict=True)))]
    docs = spark.createDataFrame(rows_of(enumerate(texts)), SCHEMA)
    found = {r.doc_id: r.score for r in context_tree.score(docs, F.expr("doc_id < 20")).collect()}
    assert found[20] > 1.1 * 300 * math.log10(1 / 3) > found[21] / 3


def test_leaks(spark, no_docs):
    rng = random.Random(5)
    items = [(i, sentence(rng, rng.randrange(12, 60))) for i in range(20)] + [(90, None), (91, "short"), (3, "")]
    texts, expected = [], set()
    for doc_id in range(60):
        item_id, item = items[rng.randrange(20)]
        edited = list(item.upper().replace(" ", "\n "))
        for _ in range(rng.randrange(int(len(item) * decontaminate.EDIT_RATE) + 1)):
            edited[rng.randrange(len(edited))] = "q"
        if doc_id % 3 == 0:
            edited = edited[: len(edited) // 2]
        else:
            expected.add((doc_id, item_id))
        texts.append((doc_id, f"{sentence(rng, 30)} {''.join(edited)} {sentence(rng, 10)}"))
    texts += [(70, None), (71, ""), (None, texts[1][1]), texts[1]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    found = decontaminate.find_items(docs, benchmark, block_chars=2_000)
    assert {(r.doc_id, r.item_id) for r in found.where("doc_id is not null").collect()} == expected
    kept = {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()}
    assert kept == {doc_id for doc_id in range(0, 60, 3)} | {70, 71}
    assert decontaminate.find_items(no_docs, benchmark.limit(0)).collect() == []


def test_languages(spark, no_docs):
    rng = random.Random(3)
    sounds = {"en": "the ing wh sh ou ed", "de": "der sch ung ü ein z", "fr": "eau é que oi ment ç", "es": "ción ñ ll os ja rr", "xx": "ъ ы щ ю"}
    text = lambda lang: " ".join("".join(rng.choices(sounds[lang].split(), k=3)) for _ in range(40))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(sounds) * 30)]
    docs = spark.createDataFrame([*rows, (900, "12 ...", "en"), (901, None, "en"), (902, "abc", None)], "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 100 or doc_id >= 900"))
    assert set(model.families) == {"germanic", "romance", "xx"}
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows)
    assert [tuple(found[i])[1:] for i in (900, 901)] == [(language.UNDETERMINED, 0.0)] * 2
    assert language.keep_identified(docs, model).where(F.col("doc_id").isin(900, 901)).count() == 0
    copies = docs.where("doc_id = 0").withColumn("doc_id", F.explode(F.sequence(F.lit(0), F.lit(3000))))
    again = language.fit(docs.where("doc_id < 100").union(copies), texts_per_language=20)
    assert all(again.predict(text.encode())[0] == lang for _, text, lang in rows)
    assert language.identify(docs.limit(3), language.fit(no_docs)).first().lang_pred == language.UNDETERMINED


def test_pipeline(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    encoded = corpus_pipeline.run(spark, path)
    assert 0.5 * docs.count() < encoded.count() < docs.count()
    assert encoded.where(F.octet_length("ids") != 4 * F.col("n_tokens")).count() == 0
