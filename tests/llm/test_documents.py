"""Operations on documents, against plain Python over small invented rows and the given tables."""

from __future__ import annotations

import gzip
import hashlib
import os
import re
import struct
import time
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from salesframe.llm import mixing, pieces, sharding, simhash, token_counts, token_files, toxicity, warc
from salesframe.llm.components import connected_components
from salesframe.llm.word_codec import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, copies string"

#: Invented texts: missing, empty, blank, repeated, odd spacing, special strings, one of 60,000 words.
TEXTS = [None, "", "  \t ", "one two three four five six", "One TWO three four five six", "one two three four five six",
         "a  b\n c ▁d <s> <|endoftext|> é漢🙂\x1c", "word " * 60_000, "x"]


def documents(spark, texts=TEXTS):
    """Rows with the texts, further columns whose names the operations use, and a null source."""
    return spark.createDataFrame([(i, t, "en", [None, "b", "a"][i % 3], 0, "s", "s", "c") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_comes_near_its_targets(spark, docs, none):
    varied = documents(spark, [f"w{i} " * (1 + i * 7 % 50) for i in range(900)] + TEXTS[:3])
    rows = mixing.mix_sources(varied).collect()
    assert len(rows) == 903 and all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in rows)
    source = {r.doc_id: r.source for r in varied.select("doc_id", "source").collect()}
    total = sum(r.size for r in rows)
    for name, weight in (("a", 1), ("b", 2), (None, 3)):
        own = [r for r in rows if source[r.doc_id] == name]
        assert own[0].target == pytest.approx(total * weight / 6)
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.01)
    assert sorted(mixing.mix_sources(varied).collect()) == sorted(rows)
    assert mixing.mix_sources(none).count() == 0 and mixing.mix_sources(docs).count() == len(TEXTS)


@pytest.mark.parametrize("most_sorted", [1, mixing.MOST_SORTED])
def test_mix_equals_serving_one_copy_at_a_time(spark, monkeypatch, most_sorted):
    monkeypatch.setattr(mixing.budget_end, "__defaults__", (most_sorted,))
    # One source has most words and the least weight; 40 small ones run dry early.
    lines = [(i, f"w{i} " * (1 + i * 7 % 50), "a" if i % 3 else f"s{i % 40:02}") for i in range(600)] + [(600, None, "a"), (601, "", None)]
    made = spark.createDataFrame(lines, "doc_id long, text string, source string")
    place = dict(made.select("doc_id", F.xxhash64("doc_id", "text", F.lit("mix"))).collect())
    size = {i: len((text or "").split()) for i, text, _ in lines}
    queues = {}
    for i, _, source in sorted(lines, key=lambda line: place[line[0]] % 2**64):
        queues.setdefault(source, []).append(i)
    shares = {r.source: r for r in mixing.source_targets(made.select("source", F.regexp_count("text", F.lit(mixing.WORD)).alias("size"))
                                                         .fillna(0, ["size"])).collect()}
    served = []
    for source, queue in queues.items():
        words = 0
        for i in queue * 3:
            words += size[i]
            served += [(words / shares[source].weight, i, source)] if size[i] else []
    taken, left = dict.fromkeys(size, 0), sum(size.values())
    for _, i, _ in sorted(served, key=lambda copy: copy[:2]):
        left -= size[i]
        if left < 0:
            break
        taken[i] += 1
    for source, queue in queues.items():
        missing = shares[source].target - sum(taken[i] * size[i] for i in queue)
        fits = [i for i in queue if taken[i] < 3 and 0 < size[i] < 2 * missing]
        if fits:
            taken[min(fits, key=lambda i: abs(missing - size[i]))] += 1  # the first in the queue, if several fit alike
    assert {r.doc_id: r.copies for r in mixing.mix_sources(made).collect()} == taken


@pytest.mark.parametrize("doc_id", [None, 5])
def test_mix_agrees_between_runs_without_distinct_ids(spark, doc_id):
    made = spark.createDataFrame([(doc_id, f"w{i} " * (1 + i % 50), "ab"[i % 2]) for i in range(300)], "doc_id long, text string, source string")
    once, again = (sorted((r.size, r.copies, r.finish) for r in mixing.mix_sources(rows).collect())
                   for rows in (made, made.repartition(7, F.rand(3))))
    assert once == again and len(once) == 300


def test_targets_stop_at_three_copies(spark):
    lines = [(s, n) for s, n in (("a", 1000), ("b", 10), ("c", 5))]
    targets = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(lines, "source string, size long")).collect()}
    assert targets == {"a": 970.0, "b": 30.0, "c": 15.0}


@pytest.mark.parametrize("shards", [1, 2, 16, 1000])
def test_shards_equal_jumping_one_draw_at_a_time(spark, shards):
    def plain(key):
        seed = 42 if key is None else xxhash.xxh64_intdigest(struct.pack("<q", key), 42)  # Spark's hash passes over nulls
        shard, after, draw = 0, 0, 0
        while after < shards:
            shard, draw = after, draw + 1
            uniform = ((xxhash.xxh64_intdigest(struct.pack("<i", draw), seed) >> 33) + 1) / 2**31
            after = max(int((shard + 1) / uniform), shard + 1)
        return shard

    keys = [None, 0, -1, 2**63 - 1, -2**63, *range(1, 500)]
    rows = spark.createDataFrame([(k,) for k in keys], "key long").select("key", sharding.jump_shard(F.col("key"), shards)).collect()
    assert [tuple(r) for r in rows] == [(k, plain(k)) for k in keys]


@pytest.mark.parametrize("doc_id", [None, 5])
def test_rows_without_distinct_ids_get_slots_of_their_own(spark, doc_id):
    made = spark.createDataFrame([(doc_id, f"t{i // 2}") for i in range(400)], "doc_id long, text string")
    rows = sharding.assign_shards(made).collect()
    assert len({r.shard for r in rows}) == 1 and sorted(r.slot for r in rows) == list(range(400))


def test_shards_only_move_rows_to_the_new_one(spark, none):
    rows = sharding.assign_shards(documents(spark, [f"t{i % 40}" for i in range(3000)]), 16).collect()
    for shard in range(16):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 130 < len(slots) < 250
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {16} and 100 < len(moved) < 260
    assert all(r.text_crc32 == zlib.crc32(f"t{r.doc_id % 40}".encode()) for r in rows)
    assert sharding.assign_shards(none).count() == 0
    assert {(r.size, r.text_crc32) for r in sharding.assign_shards(documents(spark, [None, ""])).collect()} == {(1, 0)}


def test_fingerprint_groups_equal_brute_force(spark, docs, none):
    def bits(text):
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        import xxhash
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    base = [f"w{i} v{i % 7} u{i % 3}" for i in range(120)]
    texts = TEXTS[:7] + [" ".join(base[:i] + ["changed"] + base[i:]) for i in range(0, 120, 4)] + [" ".join(base)]
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [bits(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    assert [rows[i].fingerprint for i in rows] == [f"{prints[i]:016x}" for i in rows]
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert simhash.near_duplicates(none).count() == 0 and simhash.near_duplicates(docs).count() == len(TEXTS)


@pytest.mark.parametrize("bits", [1, 2])
def test_linked_fingerprints_are_within_the_distance(spark, bits):
    values = sorted({0, 1, 3, 7, 15, -1, -2, 1 << 62, (1 << 62) + 5, 0x0F0F, 0x0F0E, 0x0F1E})
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), bits)
    found = {r.node: r.component for r in connected_components(links, "low", "high").collect()}
    near = {v: [w for w in values if bin((v ^ w) & (1 << 64) - 1).count("1") <= bits] for v in values}
    least = {v: v for v in values}
    for _ in values:
        least = {v: min(least[w] for w in near[v]) for v in values}
    assert {v: found.get(v, v) for v in values} == least


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1400)] + [(5, 5), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert found == {**{i: 0 for i in range(201)}, **{i: 1000 for i in range(1000, 1400)}}


def test_pieces_equal_the_library_and_cover_the_text(spark, docs, none):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    model = tokenizer_path("piece_bpe_32k.model")
    for row in pieces.encode_pieces(docs, model).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode(text)
        raw, ends = text.encode(), [*row.starts[1:], len(text.encode())]
        assert b"".join(raw[a:b] for a, b in zip(row.starts, ends)) == raw
    for row in pieces.digest_pieces(docs, model).collect():
        text = TEXTS[row.doc_id] or ""
        ids = library.encode(text)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
        assert (row.n_tokens, row.covered_bytes) == (len(ids), len(text.encode()))
    assert pieces.encode_pieces(none, model).count() == 0


def test_character_map_normalises_like_the_library():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True,
                                                    remove_extra_whitespaces=True)
    rules = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    characters = pieces.CharacterMap(rules.precompiled_charsmap)
    for text in ["ﬁne １２ ㍿ Å", "  two  spaces ", "été", "", "　wide　", "①②"]:
        normal, origin = pieces.normalise(text, rules, characters)
        assert normal.decode() == library.normalize(text)
        assert len(origin) == len(normal) + 1 and origin == sorted(origin)


def test_counts_equal_both_libraries(docs, none):
    import sentencepiece
    import tokenizers
    for name in ("piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"):
        path = tokenizer_path(name)
        if name.endswith(".model"):
            encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
        else:
            library = tokenizers.Tokenizer.from_file(path)
            encode = lambda text, library=library: library.encode(text, add_special_tokens=False).ids
        for row in token_counts.count_tokens(docs, path).collect():
            text = TEXTS[row.doc_id] or ""
            count = len(encode(text))
            assert (row.n_tokens, row.n_bytes, row.over_limit) == (count, len(text.encode()), count > 4096)
    assert token_counts.count_tokens(none, path).count() == 0


def test_token_files_by_sequence_and_by_key(spark, docs, none, scratch_dir):
    import tokenizers
    path, library = tokenizer_path("byte_bpe_50k.json"), tokenizers.Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    repeated = docs.unionByName(docs.filter("doc_id = 3")).unionByName(docs.filter("doc_id = 4").selectExpr(
        "cast(null as long) as doc_id", *docs.columns[1:]))
    token_files.write_token_files(repeated, path, f"{scratch_dir}/ids", block_ids=40)
    rows = sorted(token_files.read_token_files(spark, f"{scratch_dir}/ids").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8]
    before = 0
    for row in rows:
        ids = [*library.encode(TEXTS[4 if row.doc_id is None else row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (before, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        before += len(ids)
    found = token_files.fetch_documents(spark, f"{scratch_dir}/ids", [3, 8, 99]).collect()
    assert sorted(r.doc_id for r in found) == [3, 3, 8]
    token_files.write_token_files(none, path, f"{scratch_dir}/none")
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_index_is_minimal_and_turns_unknown_keys_away():
    keys = np.random.default_rng(1).choice(1 << 40, 5000, replace=False)
    displacements, slots = token_files.build_index(keys)
    assert sorted(slots) == list(range(5000))
    places, prints = np.zeros(5000, int), np.zeros(5000, np.int64)
    places[slots], prints[slots] = np.arange(5000), (token_files.mixed(keys, -1) >> np.uint64(32)).astype(np.int64)
    assert (token_files.find_places(keys, displacements, prints, places) == np.arange(5000)).all()
    assert (token_files.find_places(keys + (1 << 41), displacements, prints, places) == -1).all()


def test_toxicity_finds_held_out_texts(spark, data_root, docs, none):
    # Made-up filler with made-up insults: "grumbel" with changing endings, next to a clean majority.
    def text(i):
        words = [f"{a}{b}" for a, b in zip("kalomi tuva renso dali".split() * 9, (str(i * 31 + j) for j in range(36)))]
        letters = [w.translate(str.maketrans("0123456789", "abcdefghij")) for w in words]
        return " ".join(letters + (["grumbel" + "xyzw"[i % 4], letters[0], "grumbel" + "pqrs"[i % 4]] if i % 5 == 0 else []))

    made = documents(spark, [text(i) for i in range(1500)] + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1500)] + [(1500, None)], "doc_id long, toxic int")
    for row in toxicity.score_documents(made, labels).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) and 0 <= row.score <= 1
        assert row.predicted == int(row.doc_id < 1500 and row.doc_id % 5 == 0)
    assert toxicity.score_documents(docs, labels.limit(0)).count() == len(TEXTS)
    assert toxicity.score_documents(none, labels).count() == 0


def test_clauses_are_scored_in_their_context():
    # Made-up insults and threats.
    def read(text):
        return [(context, weight) for context, weight, _ in toxicity.Grammar({"idiot": 3.0, "moron": 2.0, "kill": 4.0}).clauses(text)]

    assert read("You are glad. Idiot it is") == [("plain", 3.0)]
    assert read("you are an idiot") == read("you idiot, idiot (idiot) moron") == [("aimed", 3.0)]
    assert read("you are not an idiot") == read("It is not, as " + "far as anyone can tell from here, " * 50 + "an idiot") == [("negated", 3.0)]
    assert read("it's never not you, idiot") == [("aimed", 3.0)]
    assert read("the paper said you are an idiot! you moron; fine") == [("reported", 3.0), ("aimed", 2.0)]
    assert read("i will kill you, tom") == read("i will kill him") == [("aimed", 4.0)]
    assert read("i will kill time") == [("plain", 1.0)] and read("") == read("anidiot") == []


def test_toxic_clauses_equal_reading_every_clause_apart():
    random, words = np.random.default_rng(5), "you not said idiot kill. tea, him! moron\n so; (idiot) : never".split(" ")
    grammar = toxicity.Grammar({"idiot": 3.0, "moron": 2.0, "kill": 4.0})
    for _ in range(300):
        text = " ".join(random.choice(words, 30))
        assert [*grammar.clauses(text)] == [found for clause in re.split(r"[.!?;:\n]", text) for found in grammar.clauses(clause)]


def test_threats_count_by_whom_they_are_aimed_at(spark):
    # Made-up threats, and a manual that only sounds like one.
    texts = ["I will kill you, Tom", "I will kill him", "I will kill Tom", "Kill the process. " * 50, "A quiet day"]
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    you, him, tom, manual, quiet = (r.score for r in toxicity.score_documents(documents(spark, texts), labels).orderBy("doc_id").collect())
    assert you == him > 0.5 > tom == manual > quiet


def test_derived_records_refer_to_their_response(spark, scratch_dir):
    # A made-up capture.
    page = "<html><head><style>p{}</style></head><body><p>A &amp; B</p><!-- x --><p>two\n words</p></body></html>".encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page
    record = (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Payload-Digest: {warc.digest(page)}\r\n"
              f"Content-Length: {len(http)}\r\n\r\n").encode() + http + b"\r\n\r\n"
    rows = spark.createDataFrame([(record,), (None,), (b"",), (b"WARC/1.0\r\nWARC-Type: request\r\n\r\n",)], "record binary")
    derived = warc.derive_records(rows)
    made = {r.warc_type: r for r in derived.collect()}
    assert made.keys() == {"metadata", "conversion"} and made["conversion"].block == "A & B\ntwo words"
    assert all(r.refers_to == "<urn:x:1>" and r.digest_matches and r.http_status == 200 for r in made.values())
    warc.write_warc(derived, f"{scratch_dir}/warc")
    read = [bytes(r.record) for r in warc.read_warc(spark, f"{scratch_dir}/warc").collect()]
    assert len(read) == 2 and any(b"A & B\ntwo words" in r for r in read)


def test_page_text_follows_the_markup():
    # Made-up pages with broken markup.
    assert warc.plain_text('<p title="a > b">shown</p><a href=\'>\' x=y>and</a> this') == "shown\nand this"
    assert warc.plain_text("before<script>var a = '<p>';") == warc.plain_text("before<!-- a <p>x</p>") == "before"
    assert warc.plain_text("a<SCRIPT>x</b></Script >b<!-->c<br/>1 < 2 &lt;p&gt;<!DOCTYPE x></ >d") == "a b c\n1 < 2 <p>d"
    assert warc.plain_text("") == warc.plain_text("<p") == ""


@pytest.mark.parametrize("part", ["<!-- a ", "<script>a ", "<p a=", "<p a=\"", "<a ", "</script ", "<", "= ' \" <b", "<p>a</p>"])
def test_page_text_takes_linear_time(part):
    start = time.process_time()
    warc.plain_text(part * (5_000_000 // len(part)))
    assert time.process_time() - start < 10  # a second try at every part would take hours


def test_packed_payloads_of_either_version_are_read(spark, scratch_dir, none):
    # Made-up captures of one page, packed in different ways; one is stored twice.
    page = "<p>Gr\u00fc\u00dfe</p>".encode() * 3
    packed, raw = gzip.compress(page), zlib.compress(page)[2:-4]
    chunked = b"5;x=y\r\n" + packed[:5] + b"\r\n" + f"{len(packed) - 5:X}\r\n".encode() + packed[5:] + b"\r\n0\r\n\r\n"
    sent = [("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunked), ("Content-Encoding: deflate", raw),
            ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", page), ("Content-Encoding: br", b"?"), ("X: y", page), ("X: y", page)]
    file = b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    for number, (fields, body) in enumerate(sent):
        block = f"HTTP/1.1 200 OK\r\n{fields}\r\n\r\n".encode() + body
        file += (f"WARC/1.{number % 2}\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:{min(number, 4)}>\r\nWARC-Payload-Digest: "
                 f"{warc.digest(packed if number == 0 else body)}\r\nContent-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"
    with open(f"{scratch_dir}/a.warc", "wb") as out:
        out.write(file)
    made = warc.derive_records(warc.read_warc(spark, f"{scratch_dir}/a.warc")).filter("warc_type = 'conversion'").collect()
    text = "Gr\u00fc\u00dfe\n" * 2 + "Gr\u00fc\u00dfe"
    assert sorted((r.refers_to, r.block) for r in made) == [(f"<urn:x:{n}>", "" if n == 3 else text) for n in (0, 1, 2, 3, 4, 4)]
    assert all(r.digest_matches for r in made) and len({r.record_id for r in made}) == 5
    assert warc.derive_records(none, "text").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_pipeline_stage_keeps_the_columns(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, kept = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, base).checkpoint()
        assert kept.columns == columns and 0 < kept.count(), name
    assert corpus_pipeline.STAGES[-1][1](spark, kept, base).count() == kept.count()


def test_pipeline_stages_take_odd_and_empty_tables(spark, data_root, docs, none):
    base = os.path.join(data_root, "sf0.001")
    for table in (docs, none):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, table, base).count() <= 3 * len(TEXTS)


def test_one_document_of_each_group_stays_whatever_the_ids(spark):
    # Made-up texts: groups without ids, an id shared by different texts, and rows that are equal throughout.
    alpha, beta, gamma, omega = (" ".join(f"{w}{i}" for i in range(30)) for w in ("alpha", "beta", "gamma", "omega"))
    rows = [(None, alpha), (None, alpha), (None, beta), (9, beta), (7, gamma), (7, gamma), (7, omega), (None, "zeta")]
    made = spark.createDataFrame([(i, t, "en", "a", 0, "s", "s", "c") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_each_group(spark, made, "").select("doc_id", "text").collect()
    assert sorted(kept, key=lambda r: r.text) == [(None, alpha), (9, beta), (7, gamma), (7, omega), (None, "zeta")]


@pytest.mark.parametrize("doc_id", [None, 5])
def test_mix_counts_copies_by_row_whatever_the_ids(spark, doc_id):
    texts = [f"w{i // 2} " * (1 + i // 2 * 7 % 50) for i in range(900)]  # every text twice
    made = spark.createDataFrame([(doc_id, t, "en", "ab"[i // 2 % 2], 0, "s", "s", "c") for i, t in enumerate(texts)], SCHEMA)
    words = {"a": 0, "b": 0}
    for row in corpus_pipeline.mix_to_weights(spark, made, "").collect():
        words[row.source] += len(row.text.split())
    total = sum(len(t.split()) for t in texts)
    assert words == {"a": pytest.approx(total / 3, rel=0.01), "b": pytest.approx(total * 2 / 3, rel=0.01)}
