"""Jobs over single bases and lengths, against plain loops over the study records with odd rows."""

from __future__ import annotations

import cmath
import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import pandas as pd
import pytest

from fraglens.operators import identity
from fraglens.plans import features, tables
from tests.conftest import data_dir
from tests.rows import reads_df, record

FOLDER = "odd"


@pytest.fixture(scope="module")
def proper(spark):
    return [r for r in tables.reads(spark, data_dir(FOLDER)).collect() if r.flag & 2]


def placed(record, text):
    """(place, sign) for each sign of a text with one sign per read base."""
    if not re.fullmatch("([0-9]+[MIDNSHP=X])+", record.cigar):
        return []
    found, read, place = [], 0, record.pos
    for length, kind in re.findall("([0-9]+)(.)", record.cigar):
        if kind in "M=X":
            found += [(place + k, read + k) for k in range(int(length))]
        read += int(length) * (kind in "MIS=X")
        place += int(length) * (kind in "MDN=X")
    return [(p, text[k]) for p, k in found] if read == len(text) else []


def calls(record):
    return [(p, c) for tag in record.tags if tag.startswith("XM:Z:") for p, c in placed(record, tag[5:]) if c in "Zz"]


def test_cpg_sites(spark, proper):
    expected = defaultdict(lambda: [0, 0])
    for r in proper:
        for place, call in calls(r):
            expected[r.sample_id, r.rname, place][call == "z"] += 1
    found = {tuple(r[:3]): tuple(r[3:]) for r in features.cpg_site_methylation(spark, data_dir(FOLDER)).collect()}
    assert found == {k: (a, b, a / (a + b)) for k, (a, b) in expected.items()} and found


def test_methylation_runs(spark, proper):
    fragments = defaultdict(lambda: defaultdict(set))
    for r in proper:
        for place, call in calls(r):
            fragments[r.sample_id, r.rname, r.qname][place].add(call)
    expected = Counter()
    for (sample, _, _), sites in fragments.items():
        for state, run in groupby(min(sites[p]) for p in sorted(sites) if len(sites[p]) == 1):
            expected[sample, state == "Z", len(list(run))] += 1
    assert {tuple(r[:3]): r.n for r in features.methylation_haplotypes(spark, data_dir(FOLDER)).collect()} == expected


def test_periodicity(spark, proper):
    lengths = defaultdict(list)
    for r in proper:
        if 51 <= r.tlen <= 150:
            lengths[r.sample_id].append(r.tlen)
    found = {(r.sample_id, r.cycles): (r.n, r.power) for r in features.fragment_periodicity(spark, data_dir(FOLDER)).collect()}
    assert len(found) == 16 * len(lengths) > 0
    for (sample, cycles), (n, power) in found.items():
        wave = abs(sum(cmath.exp(2j * math.pi * cycles * x / 100) for x in lengths[sample])) ** 2 / n ** 2
        assert n == len(lengths[sample]) and math.isclose(power, wave, abs_tol=1e-9)


def made_up_people(spark):
    """Reads of seven samples from five made-up people, short enough to overlap, with a few wrong bases."""
    random = np.random.default_rng(8)
    people = random.choice(list("ACGTacgt"), (5, 60))
    people[:, ::3] = people[0, ::3]
    rows = []
    for k in range(300):
        sample, start = k % 7, int(random.integers(0, 50))
        bases = people[sample % 5, start:start + 10].copy()
        bases[random.random(len(bases)) < 0.05] = "N"
        rows.append(record(sample=f"S{sample}", qname=f"q{k}", pos=start + 1, seq="".join(bases[:8]), rname=f"chr{k % 2}", tags=[f"XG:Z:{['CT', 'GA', 'TT'][k % 3]}"]))
    return reads_df(spark, rows + rows[:20])


@pytest.mark.parametrize("at_once", [3, 512])
def test_sample_identity(spark, monkeypatch, at_once):
    monkeypatch.setattr(identity, "SAMPLES_AT_ONCE", at_once)
    monkeypatch.setattr(identity, "SITES_AT_ONCE", at_once * 10)
    reads = made_up_people(spark)
    counts = defaultdict(lambda: defaultdict(Counter))
    for r in reads.collect():
        strand = next((t for t in ("XG:Z:CT", "XG:Z:GA") if t in r.tags), None)
        for place, base in placed(r, r.seq.upper()) if strand else []:
            base = {"XG:Z:CTC": "T", "XG:Z:GAG": "A"}.get(strand + base, base)
            if base in "ACGT":
                counts[r.rname, place, strand][r.sample_id][base] += 1
    expected = defaultdict(lambda: [0, 0])
    for site in counts.values():
        letters = {s: c.most_common(1)[0][0] for s, c in site.items() if len(c) == 1 or c.most_common(2)[0][1] > c.most_common(2)[1][1]}
        if sum(n >= 2 for n in Counter(letters.values()).values()) >= 2:
            for a, b in combinations(sorted(letters), 2):
                expected[a, b][0] += 1
                expected[a, b][1] += letters[a] == letters[b]
    found = {tuple(r[:2]): tuple(r[2:]) for r in identity.concordance(reads).collect()}
    assert found == {k: (n, same, same / n) for k, (n, same) in expected.items()} and len(found) == 21
    assert found["S0", "S5"][2] == found["S1", "S6"][2] == 1


def test_identity_keeps_bases_together(spark):
    """A record is one row of text until its bases are compared, and a variable stretch one row of bits."""
    reads = made_up_people(spark)
    proper = reads.where("array_contains(tags, 'XG:Z:CT') or array_contains(tags, 'XG:Z:GA')")
    assert identity.tiled_bases(reads, identity.numbered_samples(reads)).count() == proper.count()
    made = identity._variable_letters(pd.DataFrame({"rname": "chr1", "strand": "XG:Z:CT", "tile": 0, "sample": range(4), "at": 0, "text": ["ATA", "ATA", "ATG", "ATG"]}), 64)
    assert made[["held", "first", "second"]].to_numpy().tolist() == [[4, 0, 0]] * 2 + [[4, 0, 4]] * 2
