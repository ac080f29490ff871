import random

from pyspark.sql import functions as F

from playstar.llm import line_dedup
from playstar.llm.line_dedup import drop_repeated_lines

SCHEMA = "doc_id long, text string, line string, lines int"


def shingles(line):
    return {line[i:i + 9] for i in range(max(1, len(line) - 8))}


def plain_dedup(documents, similarity=0.8):
    """Compare all lines with each other and keep the first of each component."""
    places = [(i, n, line.strip(" ")) for i, text in sorted(documents.items()) for n, line in enumerate((text or "").split("\n"))]
    different = list(dict.fromkeys(line for *_, line in places if line))
    sets, group = {x: shingles(x) for x in different}, {x: x for x in different}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for k, a in enumerate(different):
        for b in different[:k]:
            common = len(sets[a] & sets[b])
            if common >= similarity * (len(sets[a]) + len(sets[b]) - common):
                group[find(a)] = find(b)
    seen, kept = set(), {i: [] for i in documents}
    for i, n, line in places:
        if not line or find(line) not in seen:
            kept[i].append(documents[i].split("\n")[n] if documents[i] else "")
        if line:
            seen.add(find(line))
    return {i: "\n".join(kept[i]) if documents[i] is not None else None for i in documents}


def made_up_documents(seed, count=60):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(300)]
    lines = [" ".join(rng.choices(words, k=rng.randint(12, 40))) for _ in range(120)]
    lines += ["", "  ", "x", "日本語の長い行です、言葉の間に空白はありません。" * 2]

    def variant(line):
        at = rng.randrange(len(line) + 1)
        return line[:at] + rng.choice(["", "z", "q"]) + line[at + 1:] if rng.random() < 0.4 else line

    return {i: "\n".join(variant(rng.choice(lines)) for _ in range(rng.randint(1, 9))) for i in range(count)}


def test_equals_comparing_all_lines(spark):
    documents = made_up_documents(1) | {900: None, 901: "", 902: "\n\n"}
    frame = spark.createDataFrame([(i, t, "made up", 7) for i, t in documents.items()], SCHEMA)
    got = drop_repeated_lines(frame)
    assert got.columns == ["doc_id", "text", "line", "lines", "dropped_lines"]
    rows, expected = {r.doc_id: r for r in got.collect()}, plain_dedup(documents)
    kept = [(i, line) for i, r in rows.items() for line in (r.text or "").split("\n")]
    needed = [(i, line) for i, text in expected.items() for line in (text or "").split("\n")]
    assert rows[900].text is None and not set(needed) - set(kept)
    # signatures may miss a pair that is barely alike
    assert len(kept) <= len(needed) + 0.02 * sum(r.dropped_lines for r in rows.values())
    for i, text in documents.items():
        left = rows[i].lines - rows[i].dropped_lines
        assert left == (len(rows[i].text.split("\n")) if text is not None and left else 0)


def test_many_variants_of_a_line_and_unlike_lines_in_a_bucket(spark):
    base = "the quick brown fox jumps over the lazy dog while seven wizards watch from a hill "
    texts = [base + f"and count {i}" for i in range(300)]
    # the same words at word starts, but other text between them
    texts += [f"{'-'.join(str(i * k) for k in range(30))}" for i in range(1, 40)]
    frame = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.text for r in drop_repeated_lines(frame).collect()}
    assert got[0] == texts[0] and not any(got[i] for i in range(1, 300))
    assert got == plain_dedup(dict(enumerate(texts)))


def test_a_large_group_alike_only_through_its_original(spark):
    rng = random.Random(4)
    base = " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(16))
    # made-up typing errors, one in each line
    texts = [base] + [base[:i] + c + base[i + 1:] for i in range(8, 100, 3) for c in "QXYZ"]
    # lines that share a passage and are alike only in pairs
    passage = " ".join("".join(rng.choices("klmnopqrst", k=6)) for _ in range(12))
    for _ in range(40):
        own = "".join(rng.choices("uvwxyz", k=45))
        texts += [f"{passage} {own}", f"{passage} {own}!"]
    frame = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.text for r in drop_repeated_lines(frame).collect()}
    kept, needed = {i for i, t in got.items() if t}, {i for i, t in plain_dedup(dict(enumerate(texts))).items() if t}
    # signatures may miss a pair that is barely alike
    assert needed <= kept and len(kept - needed) <= 0.02 * len(texts)


def test_pairs_grow_with_the_lines_of_a_group_not_with_their_square(spark, monkeypatch):
    rng, compared, alike = random.Random(5), [], line_dedup._alike
    base = " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(40))
    # made-up typing errors, two in each line
    texts = [base] * 3
    for _ in range(600):
        i, j = sorted(rng.sample(range(len(base)), 2))
        texts.append(f"{base[:i]}{rng.choice('QXYZ')}{base[i:j]}{rng.choice('QXYZ')}{base[j:]}")

    def counted(pairs, *others):
        compared.append(pairs.count())
        return alike(pairs, *others)

    monkeypatch.setattr(line_dedup, "_alike", counted)
    frame = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.text for r in drop_repeated_lines(frame).collect()}
    assert {i for i, t in got.items() if t} == {0}
    assert len(texts) <= sum(compared) <= line_dedup.LEADERS * line_dedup.BANDS * len(texts)


def test_bitmaps_rule_out_no_like_pair(spark):
    rng = random.Random(6)
    base = "".join(rng.choices("abcdefghij ", k=400))
    # made-up lines with ever more changes
    texts = [base[:i] + "".join(rng.choices("klmnop", k=k)) + base[i + k:] for k in range(0, 120, 2) for i in (0, 150)]
    lines = spark.createDataFrame(list(enumerate(texts)), "line_id long, line string")
    candidates = lines.select("line_id", line_dedup._shingle_set(lines.line).alias("shingles"))
    maps = line_dedup._bitmaps(candidates)
    pairs = maps.alias("a").join(maps.alias("b"), line_dedup._may_be_alike(0.8)).selectExpr("a.line_id", "b.line_id")
    found, sets = {tuple(r) for r in pairs.collect()}, [shingles(t) for t in texts]
    like = {(i, j) for i, x in enumerate(sets) for j, y in enumerate(sets) if len(x & y) >= 0.8 * len(x | y)}
    assert like <= found and len(found) < 0.5 * len(texts) ** 2


def test_lines_without_blanks(spark):
    rng, texts = random.Random(3), []
    for i in range(60):
        path = "".join(rng.choices("abcdefghij/-", k=90))
        texts += [f"https://example.org/{path}?page=1", f"https://example.org/{path}?page=2"]
        row = "\t".join(str(rng.randrange(10 ** 6)) for _ in range(20))
        texts += [f"{i + 100}\t{row}", f"{i + 500}\t{row}"]
    texts += ["abcd\refgh\rijkl"] * 2
    frame = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.text for r in drop_repeated_lines(frame).collect()}
    assert got == {i: "" if i % 2 else t for i, t in enumerate(texts)}


def test_empty_table_repeated_rows_and_missing_ids(spark):
    frame = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_lines(frame).collect() == []
    frame = spark.createDataFrame([(1, "same line", "", 0)] * 2 + [(None, "same line\nother", "", 0)], SCHEMA)
    assert sorted((r.doc_id or 9, r.text) for r in drop_repeated_lines(frame).collect()) == [
        (1, "same line"), (1, "same line"), (9, "other")]


def test_texts_of_candidates_are_picked_out_before_they_move(spark):
    lines = spark.range(20_000).select(F.xxhash64("id").alias("at"), F.col("id").alias("line"))
    wanted = lines.where("line % 50 = 0").select("at")
    picked = line_dedup._likely(lines, wanted)
    assert picked.join(wanted, "at").count() == 400 and picked.count() < 400 + 2500
    plan = picked._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert "BroadcastNestedLoopJoin" in plan and "SortMergeJoin" not in plan.split("BroadcastExchange")[0]
    assert line_dedup._likely(lines, wanted.limit(0)).count() == 0
