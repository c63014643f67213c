"""Plain-Python statements of job semantics, used as test expectations.

They work row by row on small inputs, independently of the Spark code.
"""

from __future__ import annotations

import json
import math
import re

STOP = set((
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself "
    "she her hers herself it its itself they them their theirs themselves what which who whom this "
    "that these those am is are was were be been being have has had having do does did doing a an "
    "the and but if or because as until while of at by for with about against between into through "
    "during before after above below to from up down in out on off over under again further then "
    "once here there when where why how all any both each few more most other some such no nor not "
    "only own same so than too very s t can will just don should now d ll m o re ve y ain aren "
    "couldn didn doesn hadn hasn haven isn ma mightn mustn needn shan shouldn wasn weren won wouldn"
).split()) | {"rt"}
SPLITS = {"cannot": ["can", "not"], "gimme": ["gim", "me"], "gonna": ["gon", "na"], "gotta": ["got", "ta"],
          "lemme": ["lem", "me"], "wanna": ["wan", "na"]}
AUX = "is|are|was|were|have|has|had|would|do|does|did|could|should|might|must"


# ------------------------------------------------------------------ feed

def split_objects(payload: str):
    """(objects, ok): JSON values of a payload separated by nothing or JSON
    white space; ok is False when the payload is not such a sequence."""
    dec = json.JSONDecoder()
    s = payload.strip(" \t\r\n")
    i, out = 0, []
    while i < len(s):
        try:
            val, j = dec.raw_decode(s, i)
        except json.JSONDecodeError:
            return out, False
        out.append(val)
        i = j
        while i < len(s) and s[i] in " \t\r\n":
            i += 1
    return out, True


def feed_reason(payload: str):
    if payload.strip() == "":
        return "blank"
    objs, ok = split_objects(payload)
    if ok and len(objs) >= 2 and all(isinstance(o, dict) for o in objs):
        return "several_objects"
    if not ok or len(objs) != 1 or not isinstance(objs[0], dict):
        return "not_json"
    o = objs[0]
    if "id_str" not in o and ("limit" in o or "delete" in o):
        return "notice"
    if not all(isinstance(o.get(k), str) for k in ("id_str", "text", "lang")):
        return "missing_field"
    if o["lang"] != "en":
        return "not_english"
    return None


def stored_posts(feed_rows):
    """{(analysis_id, post_id): row} keeping the smallest delivery_id."""
    best = {}
    for r in feed_rows:
        if feed_reason(r["payload"]) is None:
            o = json.loads(r["payload"])
            key = (r["analysis_id"], o["id_str"])
            if key not in best or r["delivery_id"] < best[key]["delivery_id"]:
                best[key] = dict(r, post_id=o["id_str"], text=o["text"], created_at=o.get("created_at"),
                                 author_id=(o.get("user") or {}).get("id_str"))
    return best


# ------------------------------------------------------------------ text

def normalize(text: str) -> str:
    t = text.lower()
    t = re.sub(r"(?:www\.|https?://)\S+", "", t)
    t = re.sub(r"@\S+", "", t)
    t = re.sub(r"#(\S+)", r"\1", t)
    t = re.sub(r"\b(" + AUX + r")n't\b", r"\1 not", t)
    t = re.sub(r"\bwon't\b", "will not", t)
    t = re.sub(r"\bcan't\b", "can not", t)
    return re.sub(r"[^a-zA-Z]", " ", t)


def tokenize(text: str, keep_negations: bool = False):
    out = []
    for piece in normalize(text).split(" "):
        if piece:
            out.extend(SPLITS.get(piece, [piece]))
    drop = STOP - ({"no", "nor", "not"} if keep_negations else set())
    return [t for t in out if t not in drop]


# ------------------------------------------------------------------ hashing

def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Signed 32-bit MurmurHash3 (x86 variant)."""
    m = 0xFFFFFFFF
    c1, c2 = 0xCC9E2D51, 0x1B873593

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & m
    h = seed & m
    n = len(data)
    for i in range(n // 4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = rotl((k * c1) & m, 15)
        h ^= (k * c2) & m
        h = (rotl(h, 13) * 5 + 0xE6546B64) & m
    tail = data[n - n % 4:]
    k = 0
    for i, b in enumerate(tail):
        k ^= b << (8 * i)
    if tail:
        k = rotl((k * c1) & m, 15)
        h ^= (k * c2) & m
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & m
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & m
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(term: str, n: int) -> int:
    return murmur3_32(term.encode("utf-8")) % n


# ------------------------------------------------------------------ frames

def reassemble(lines):
    """lines: iterable of (source, seq, analysis_id, line) -> list of frames."""
    by_source = {}
    for src, seq, aid, line in lines:
        by_source.setdefault(src, []).append((seq, aid, line))
    frames = []
    for src, rows in by_source.items():
        first, buf, aid0 = None, [], None
        for seq, aid, line in sorted(rows, key=lambda r: r[0]):
            if line == "":
                continue
            if line.startswith("<tweet>"):
                if line.endswith("</tweet>"):
                    frames.append((src, seq, seq, aid, line))
                    first, buf = None, []
                else:
                    first, buf, aid0 = seq, [line], aid
            elif first is not None:
                buf.append(line)
                if line.endswith("</tweet>"):
                    frames.append((src, first, seq, aid0, " ".join(buf)))
                    first, buf = None, []
    return frames


def decode(frame: str):
    body = frame.replace("<tweet>", "").replace("</tweet>", "")
    head = body[:19]
    if len(head) == 19 and all(c in "0123456789" for c in head):
        return head, body[19:]
    return None


# ------------------------------------------------------------------ keywords

def words(text: str):
    return {w.lower() for w in re.findall(r"[^\W_]+", text)}


def phrase_words(phrase: str):
    return [w.lower() for w in re.findall(r"[^\W_]+", phrase)]


# ------------------------------------------------------------------ naive bayes

def naive_bayes_parameters(docs, classes, v):
    """docs: list of (label, tokens). Returns (idf, loglik, prior) dicts."""
    n = len(docs)
    tf_docs = []
    df = {}
    for label, toks in docs:
        tf = {}
        for t in toks:
            b = bucket(t, v)
            tf[b] = tf.get(b, 0) + 1
        tf_docs.append((label, tf))
        for b in tf:
            df[b] = df.get(b, 0) + 1
    idf = {b: math.log((n + 1) / (d + 1)) for b, d in df.items()}
    w = {c: {} for c in classes}
    for label, tf in tf_docs:
        for b, c in tf.items():
            w[label][b] = w[label].get(b, 0.0) + c * idf[b]
    totals = {c: sum(w[c].values()) for c in classes}
    loglik = {(c, b): math.log((w[c].get(b, 0.0) + 1) / (totals[c] + v)) for c in classes for b in df}
    counts = {c: sum(1 for label, _ in docs if label == c) for c in classes}
    prior = {c: math.log((counts[c] + 1) / (n + len(classes))) for c in classes}
    return idf, loglik, prior, totals, n


def naive_bayes_scores(tokens, idf, loglik, prior, totals, n, v):
    tf = {}
    for t in tokens:
        b = bucket(t, v)
        tf[b] = tf.get(b, 0) + 1
    scores = {}
    for c in prior:
        s = prior[c]
        for b, cnt in tf.items():
            weight = idf.get(b, math.log(n + 1))
            ll = loglik.get((c, b), -math.log(totals[c] + v))
            s += cnt * weight * ll
        scores[c] = s
    return scores


# ------------------------------------------------------------------ corpus and vectors

def corpus_label(polarity):
    lab = (polarity or "").strip()
    return int(lab) if lab in ("0", "2", "4") else None


def accepted_corpus(rows):
    return [dict(r, label=corpus_label(r["polarity"])) for r in rows
            if corpus_label(r["polarity"]) is not None and r["text"] is not None]


def java_whitespace_split(text: str):
    """Lower-case and split at single white-space characters, dropping
    trailing empty pieces (an empty text gives one empty piece)."""
    if text == "":
        return [""]
    pieces = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def parse_vectors(lines):
    """{word: (vector, line_no)} of well-formed vector lines, first line wins.
    Values are stored as 32-bit floats, as the vector table keeps them."""
    import numpy as np
    dims = int(next(r["line"] for r in lines if r["line_no"] == 1).split()[1])
    out = {}
    for r in sorted(lines, key=lambda r: r["line_no"]):
        if r["line_no"] == 1:
            continue
        p = re.sub(r"\s+$", "", r["line"]).split(" ")
        if len(p) == dims + 1 and all(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", x) for x in p[1:]):
            out.setdefault(p[0], ([float(v) for v in np.asarray(p[1:], dtype=np.float32)], r["line_no"]))
    return out


def cosine(x, y):
    import numpy as np
    x, y = np.asarray(x, dtype=float), np.asarray(y, dtype=float)
    d = np.linalg.norm(x) * np.linalg.norm(y)
    return None if d == 0 else float(x @ y / d)


def multinomial_nb(docs, classes, v, use_idf=True, feature=None):
    """Fit and return a scoring function for tokens lists; ``feature`` maps a
    token to its feature index (hashed bucket by default)."""
    feature = feature or (lambda t: bucket(t, v))
    n = len(docs)
    tfs = []
    df = {}
    for label, toks in docs:
        tf = {}
        for t in toks:
            f = feature(t)
            if f is not None:
                tf[f] = tf.get(f, 0) + 1
        tfs.append((label, tf))
        for f in tf:
            df[f] = df.get(f, 0) + 1
    idf = {f: (math.log((n + 1) / (d + 1)) if use_idf else 1.0) for f, d in df.items()}
    w = {c: {} for c in classes}
    for label, tf in tfs:
        for f, c in tf.items():
            w[label][f] = w[label].get(f, 0.0) + c * idf[f]
    tot = {c: sum(w[c].values()) for c in classes}
    prior = {c: math.log((sum(1 for lab, _ in docs if lab == c) + 1) / (n + len(classes))) for c in classes}

    def score(tokens):
        tf = {}
        for t in tokens:
            f = feature(t)
            if f is not None:
                tf[f] = tf.get(f, 0) + 1
        out = {}
        for c in classes:
            s = prior[c]
            for f, cnt in tf.items():
                weight = idf.get(f, math.log(n + 1) if use_idf else 1.0)
                s += cnt * weight * math.log((w[c].get(f, 0.0) + 1) / (tot[c] + v))
            out[c] = s
        return out
    return score
