"""Plain-Python versions of the extraction rules, used to check the Spark plans on small
tables.  Written straight from the rules (sets, dicts and loops), independent of the
DataFrame code."""

from __future__ import annotations

import regex

LABEL = "http://www.w3.org/2000/01/rdf-schema#label"
TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
SEE_ALSO = "http://www.w3.org/2000/01/rdf-schema#seeAlso"
ABSTRACT = "http://kb.invalid/ontology/abstract"
LINK = "http://kb.invalid/ontology/wikiPageWikiLink"

TOKEN = regex.compile(r"\p{N}+(?:[.,]\p{N}+)+|[\p{L}\p{N}_#'-]+|[^\s\p{L}\p{N}_#'-]")
SENTENCE = regex.compile(r"(?:[^.!?\r\n]|(?<=\p{N})\.(?=\p{N}))+[.!?]*")
LOCAL = regex.compile(r"([\p{L}_][\p{L}\p{N}._\-]*)$")

_ESC = {"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f", '"': '"', "'": "'", "\\": "\\"}


def unescape(body: str) -> str:
    out, i = [], 0
    units: list[int] = []

    def flush():
        if units:
            out.append(b"".join(u.to_bytes(2, "big") for u in units).decode("utf-16-be", "replace"))
            units.clear()

    while i < len(body):
        c = body[i]
        if c == "\\" and i + 1 < len(body):
            e = body[i + 1]
            if e == "u" and regex.fullmatch(r"[0-9A-Fa-f]{4}", body[i + 2 : i + 6] or ""):
                units.append(int(body[i + 2 : i + 6], 16))
                i += 6
                continue
            flush()
            if e == "U" and regex.fullmatch(r"[0-9A-Fa-f]{8}", body[i + 2 : i + 10] or ""):
                out.append(chr(int(body[i + 2 : i + 10], 16)))
                i += 10
                continue
            out.append(_ESC.get(e, e))
            i += 2
            continue
        flush()
        out.append(c)
        i += 1
    flush()
    return "".join(out)


def parse_line(line: str):
    """None for empty/comment lines, 'reject' for bad ones, else the triple tuple."""
    s = line.strip(" \t")
    if s == "" or s.startswith("#"):
        return None
    m = regex.fullmatch(r"(<[^<>\"\s]*>|_:\S+)[ \t]+<([^<>\"\s]*)>[ \t]+(.*?)[ \t]*\.", s, regex.S)
    if not m:
        return "reject"
    subj = m.group(1)
    subj = subj[1:-1] if subj.startswith("<") else subj
    pred, o = m.group(2), m.group(3)
    if regex.fullmatch(r"<[^<>\"\s]*>", o):
        return (subj, pred, o[1:-1], "iri", None, None)
    if regex.fullmatch(r"_:\S+", o):
        return (subj, pred, o, "bnode", None, None)
    lm = regex.fullmatch(
        r"\"((?:[^\"\\]|\\.)*)\"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^<([^<>\"\s]*)>)?", o, regex.S
    )
    if not lm:
        return "reject"
    return (subj, pred, unescape(lm.group(1)), "literal", lm.group(2), lm.group(3))


def local_name(iri: str) -> str:
    for i in range(len(iri)):
        m = LOCAL.fullmatch(iri[i:])
        if m:
            return m.group(1)
    return iri


def tokens(text: str) -> list[str]:
    return TOKEN.findall(text)


def sentences(text: str) -> list[list[str]]:
    out = []
    for s in SENTENCE.findall(text):
        s = s.strip()
        if s:
            out.append(tokens(s))
    return out


def pattern(label: str) -> list[str]:
    cleaned = regex.sub(r"\([^)]*(?:\)|$)", " ", label)
    toks = [t for t in tokens(cleaned) if t != ")"]
    return toks[: toks.index(",")] if "," in toks else toks


def _pick(rows):
    """rows: iterable of (obj, lang, datatype, kind); preferred en, then smallest text."""

    def k(r):
        return (r[1] != "en", r[0], (r[1] is not None, r[1] or ""), (r[2] is not None, r[2] or ""))

    return min(rows, key=k)


def _resolve(cands):
    def nk(n):
        return tuple((v is not None, v or "") for v in n)

    kept = []
    for st, en, node in sorted(cands, key=lambda c: (-(c[1] - c[0] + 1), c[0], nk(c[2]))):
        if all(en < a or b < st for a, b, _ in kept):
            kept.append((st, en, node))
    return kept


def _prune(graph: set) -> tuple[set, set]:
    labelled = {t[0] for t in graph if t[1] == LABEL}
    pruned = {t for t in graph if t[0] in labelled and (t[3] == "literal" or t[2] in labelled)}
    return pruned, labelled


def _node_key(node):
    return tuple((v is not None, v or "") for v in node)


def _gazetteer(entries: dict) -> dict:
    gaz = {}
    for node, label in entries.items():
        p = pattern(label)
        if not p:
            continue
        key = " ".join(p).lower()
        if key not in gaz or _node_key(node) < gaz[key][0]:
            gaz[key] = (_node_key(node), node, len(p))
    return {k: (v[1], v[2]) for k, v in gaz.items()}


def _matches(text: str, gaz: dict):
    """(tokens, kept spans) per sentence of ``text``."""
    lengths = sorted({n for _, n in gaz.values()})
    for toks in sentences(text):
        cands = []
        for st in range(len(toks)):
            for n in lengths:
                if st + n <= len(toks):
                    key = " ".join(toks[st : st + n]).lower()
                    if key in gaz and gaz[key][1] == n:
                        cands.append((st + 1, st + n, gaz[key][0]))
        yield toks, _resolve(cands)


def _row(toks, st, en, rel, s):
    return (" ".join(toks[: st - 1]), " ".join(toks[st - 1 : en]), " ".join(toks[en:]), rel, s)


class _Group:
    """Picks, per-subject rows and meaningful relations of one pruned graph."""

    def __init__(self, pruned: set, subjects: set):
        self.by_subj: dict[str, set] = {}
        for t in pruned:
            self.by_subj.setdefault(t[0], set()).add(t)
        labelled = {t[0] for t in pruned if t[1] == LABEL}
        self.articles = {}
        for s in subjects:
            if s in labelled and self.picked(s, ABSTRACT) is not None:
                self.articles[s] = self.picked(s, ABSTRACT)
        self.rows_of, self.meaningful = {}, {}
        for s, ab in self.articles.items():
            lab = self.picked(s, LABEL)
            drop = {(s, LABEL, lab[0], lab[3], lab[1], lab[2]), (s, ABSTRACT, ab[0], ab[3], ab[1], ab[2])}
            rows = [t for t in self.by_subj[s] if t not in drop]
            self.rows_of[s] = rows
            m: dict[tuple, set] = {}
            for t in rows:
                if t[1] in (LINK, SEE_ALSO):
                    continue
                m.setdefault((t[2], t[3], t[4], t[5]), set()).add(local_name(t[1]))
            self.meaningful[s] = m

    def picked(self, node, pred):
        rows = [(t[2], t[4], t[5], t[3]) for t in self.by_subj.get(node, ()) if t[1] == pred]
        return _pick(rows) if rows else None

    def cloud(self, subs, literals=True, keep=None):
        return _gazetteer(self.names(subs, literals, keep))

    def names(self, subs, literals=True, keep=None) -> dict:
        """Label of every node that the subjects' texts may name."""
        entries = {}
        for s in subs:
            for t in self.rows_of[s]:
                node = (t[2], t[3], t[4], t[5])
                if t[3] == "literal":
                    if literals:
                        entries[node] = t[2].lower()
                elif keep is None or (t[3] == "iri" and t[2] in keep):
                    lab = self.picked(t[2], LABEL)
                    if lab is not None:
                        entries[node] = lab[0]
            kind = "bnode" if s.startswith("_:") else "iri"
            entries[(s, kind, None, None)] = self.picked(s, LABEL)[0]
        return entries

    def relation_rows(self, scope: str) -> list[tuple]:
        out = []
        global_gaz = self.cloud(self.articles) if scope == "global" else None
        for s, ab in self.articles.items():
            if not self.meaningful[s]:
                continue
            gaz = global_gaz if scope == "global" else self.cloud([s])
            for toks, kept in _matches(ab[0], gaz):
                for st, en, node in kept:
                    for rel in sorted(self.meaningful[s].get(node, ())):
                        out.append(_row(toks, st, en, rel, s))
        return out


def _dump_graph(lines: list[str], store: list[tuple]) -> tuple[set, set]:
    dump = {t for t in (parse_line(x) for x in lines) if t not in (None, "reject")}
    subjects = {t[0] for t in dump if t[1] == ABSTRACT}
    described = {t for t in store if t[0] in subjects}
    merged = {t for t in described if t[1] != ABSTRACT} | dump
    objs = {t[2] for t in merged if t[3] == "iri"}
    graph = merged | {t for t in store if t[1] == LABEL and t[0] in objs}
    return graph, subjects


def relation_corpus(lines: list[str], store: list[tuple], scope: str = "global") -> list[tuple]:
    """Relation rows (leftcsv, entity, rightcsv, relation, subject) by the extraction rules."""
    graph, subjects = _dump_graph(lines, store)
    pruned, _ = _prune(graph)
    return _Group(pruned, subjects).relation_rows(scope)


def page_corpus(store: list[tuple], page_size: int = 50) -> list[tuple]:
    """Relation rows from the store alone, one graph and dictionary per page of subjects."""
    subjects = sorted({t[0] for t in store if t[1] == ABSTRACT})
    out = []
    for i in range(0, len(subjects), page_size):
        page = set(subjects[i : i + page_size])
        described = {t for t in store if t[0] in page}
        objs = {t[2] for t in described if t[3] == "iri"}
        graph = described | {t for t in store if t[1] == LABEL and t[0] in objs}
        pruned, _ = _prune(graph)
        out.extend(_Group(pruned, page).relation_rows("global"))
    return out


def entity_corpus(lines: list[str], store: list[tuple], scope: str = "global") -> list[tuple]:
    """Named-entity rows: mentions of typed, labelled nodes, one row per labelled type;
    one dictionary for all subjects, or one per subject."""
    graph, subjects = _dump_graph(lines, store)
    pruned, _ = _prune(graph)
    g = _Group(pruned, subjects)
    store_labelled = {t[0] for t in store if t[1] == LABEL}
    store_typed = {t[0] for t in store if t[1] == TYPE}
    typed = store_labelled & store_typed
    types: dict[str, set] = {}
    for t in store:
        if t[1] == TYPE and t[3] == "iri" and t[0] in store_labelled and t[2] in store_labelled:
            types.setdefault(t[0], set()).add(t[2])
    global_gaz = g.cloud(g.articles, literals=False, keep=typed) if scope == "global" else None
    out = []
    for s, ab in g.articles.items():
        gaz = global_gaz if scope == "global" else g.cloud([s], literals=False, keep=typed)
        for toks, kept in _matches(ab[0], gaz):
            for st, en, node in kept:
                for ty in sorted(types.get(node[0], ())) if node[1] == "iri" or node[1] == "bnode" else ():
                    out.append(_row(toks, st, en, local_name(ty), s))
    return out


class Mentions:
    """Mentions in all texts, the nodes they may mean, and relations they could show."""

    def __init__(self, lines: list[str], store: list[tuple]):
        self.store = set(store)
        graph, subjects = _dump_graph(lines, store)
        self.pruned, _ = _prune(graph)
        self.group = _Group(self.pruned, subjects)
        self.gazetteer = self.group.cloud(self.group.articles)
        self.named: dict[str, set] = {}
        for node, label in self.group.names(self.group.articles).items():
            if pattern(label):
                self.named.setdefault(" ".join(pattern(label)).lower(), set()).add(node)
        self.texts = {s: list(_matches(ab[0], self.gazetteer)) for s, ab in self.group.articles.items() if self.group.meaningful[s]}

    def _neighbours(self, node: tuple) -> set:
        if node[1] == "literal":
            return set()
        found = set()
        for s, p, o, kind, *_ in self.pruned:
            if kind != "literal" and p != TYPE:
                found |= ({o} if s == node[0] else set()) | ({s} if o == node[0] else set())
        return found

    def _joined(self, subj: str, node: tuple) -> bool:
        return any(
            (t[0] == subj and (t[2:] == node if node[1] == "literal" else t[3] != "literal" and t[2] == node[0]))
            or (node[1] != "literal" and t[0] == node[0] and t[3] != "literal" and t[2] == subj)
            for t in self.pruned
        )

    def linked(self) -> set[tuple]:
        out, chosen = set(), {}
        for s, sents in self.texts.items():
            around = None
            for number, (toks, kept) in enumerate(sents, 1):
                for st, en, _ in kept:
                    key = " ".join(toks[st - 1 : en]).lower()
                    nodes = self.named[key]
                    if (s, key) not in chosen:
                        around = self._neighbours((s, "iri")) if around is None and len(nodes) > 1 else around
                        chosen[s, key] = next(iter(nodes)) if len(nodes) == 1 else min(
                            nodes,
                            key=lambda n: (
                                n[1] == "literal" or n[0] != s,
                                not self._joined(s, n),
                                -len(self._neighbours(n) & around),
                                _node_key(n),
                            ),
                        )
                    out.add((s, number, st, en, *chosen[s, key], len(nodes)))
        return out

    def types(self) -> dict[str, set]:
        labelled = {t[0] for t in self.store if t[1] == LABEL}
        found: dict[str, set] = {}
        for s, p, o, kind, *_ in self.store:
            if p == TYPE and kind == "iri" and {s, o} <= labelled:
                found.setdefault(s, set()).add(o)
        return found

    def suggested(self) -> set[tuple]:
        types, uses, mentions = self.types(), {}, {}
        for s, p, o in {t[:3] for t in self.store if t[3] == "iri"}:
            if p not in (TYPE, LABEL, SEE_ALSO, ABSTRACT, LINK):
                for a in types.get(s, ()):
                    for b in types.get(o, ()):
                        uses[a, p, b] = uses.get((a, p, b), 0) + 1
        for s, _, _, _, node, kind, *_ in self.linked():
            if kind == "iri" and node != s and not any(m[:2] == (node, "iri") for m in self.group.meaningful[s]):
                mentions[s, node] = mentions.get((s, node), 0) + 1
        out = set()
        for (s, node), n in mentions.items():
            fitting = [(-u, p) for (a, p, b), u in uses.items() if a in types.get(s, ()) and b in types.get(node, ())]
            if fitting:
                less, p = min(fitting)
                out.add((s, node, n, local_name(p), -less))
        return out

    def shadowed(self) -> set[tuple]:
        out = set()
        for s, sents in self.texts.items():
            objects: dict[str, list] = {}
            for key, nodes in self.named.items():
                objects[key] = [n for n in nodes if n in self.group.meaningful[s]]
            for number, (toks, kept) in enumerate(sents, 1):
                for st in range(1, len(toks) + 1):
                    for en in range(st, len(toks) + 1):
                        key = " ".join(toks[st - 1 : en]).lower()
                        for node in objects.get(key, ()):
                            if (st, en, node) in kept:
                                continue
                            winner = self.gazetteer[key][0]
                            if winner != node:
                                why = "tie", winner[0]
                            else:
                                over = [(a - b, a, n) for a, b, n in kept if a <= en and st <= b]
                                why = "overlap", min(over)[2][0]
                            out |= {(s, number, st, en, *node, rel, *why) for rel in self.group.meaningful[s][node]}
        return out

    def repeated(self) -> set[tuple]:
        out = set()
        for s, sents in self.texts.items():
            forms: dict[str, tuple] = {}
            for number, (toks, kept) in enumerate(sents, 1):
                full = {st: (en, node) for st, en, node in kept}
                taken = {i for st, en, _ in kept for i in range(st, en + 1)}
                found = []
                for st in range(1, len(toks) + 1):
                    if st in full:
                        name = [t.lower() for t in toks[st - 1 : full[st][0]]]
                        name = name[1:] if name[0] in ("the", "a", "an") else name
                        for k in range(1, len(name) + 1):
                            for part in (name[:k], name[-k:]):
                                forms[" ".join(part)] = (*full[st][1], number, st)
                    for en in range(st, len(toks) + 1):
                        if en in taken:
                            break
                        source = forms.get(" ".join(toks[st - 1 : en]).lower())
                        if source:
                            found.append((st, en, source))
                out |= {(s, number, st, en, *source) for st, en, source in _resolve(found)}
        return out


class Pairs:
    """Pairs of mentions in the sentences of all texts, and the facts that join them."""

    def __init__(self, lines: list[str], store: list[tuple]):
        dump = {t for t in map(parse_line, lines) if t not in (None, "reject")}
        picked: dict[tuple, list] = {}
        for t in {t for t in store if t[1] == LABEL} | {t for t in dump if t[1] == ABSTRACT}:
            picked.setdefault(t[:2], []).append((t[2], t[4], t[5], t[3]))
        picked = {k: _pick(rows) for k, rows in picked.items()}
        replaced = {t[0] for t in dump if t[1] == ABSTRACT}
        self.facts: dict[tuple, set] = {}
        for t in {t for t in store if t[1] != ABSTRACT or t[0] not in replaced} | dump:
            if t[1] not in (LINK, SEE_ALSO) and picked.get(t[:2]) != (t[2], t[4], t[5], t[3]):
                self.facts.setdefault((t[0], t[2:]), set()).add(local_name(t[1]))
        gazetteer = Mentions(lines, store).gazetteer
        self.seen = []  # (tokens, left mention, right mention, forward, head, tail)
        for (_, pred), row in picked.items():
            for toks, kept in _matches(row[0], gazetteer) if pred == ABSTRACT else ():
                for a in kept:
                    for b in kept:
                        if a[0] < b[0]:
                            self.seen += [(toks, a, b, True, a[2], b[2]), (toks, a, b, False, b[2], a[2])]

    def relations(self) -> list[tuple]:
        out = []
        for toks, (st, en, _), (st2, en2, _), forward, head, tail in self.seen:
            parts = toks[: st - 1], toks[st - 1 : en], toks[en : st2 - 1], toks[st2 - 1 : en2], toks[en2:]
            for relation in self.facts.get((head[0], tail), ()) if head[1] != "literal" else ():
                out.append((*map(" ".join, parts), relation, forward, head[0], tail[0]))
        return out

    def unknown(self) -> set[tuple]:
        patterns: dict[tuple, set] = {}
        times: dict[tuple, int] = {}
        for toks, a, b, forward, head, tail in self.seen:
            if head[1] == tail[1] == "iri" and head[0] != tail[0]:
                patterns.setdefault((" ".join(toks[a[1] : b[0] - 1]).lower(), forward), set()).add((head[0], tail))
                times[head[0], tail] = times.get((head[0], tail), 0) + 1
        best: dict[tuple, tuple] = {}
        for pairs in patterns.values():
            for relation in {r for p in pairs for r in self.facts.get(p, ())}:
                share = sum(relation in self.facts.get(p, ()) for p in pairs) / len(pairs)
                for p in pairs - self.facts.keys():
                    best[p] = min(best.get(p, (0.0, "")), (-share, relation))
        return {(head, tail[0], relation, -less, times[head, tail]) for (head, tail), (less, relation) in best.items()}
