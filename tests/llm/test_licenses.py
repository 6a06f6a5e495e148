import random
from collections import Counter

import pyarrow as pa
import pytest

from matchform.llm import jobs
from matchform.llm.license_templates import standard_templates
from matchform.llm.licenses import LicenseIndex, min_lsh_bands, scan_licenses
from tests.llm.corpus import (
    collect_multiset,
    documents,
    odd_documents,
    plain_words,
    generate_text,
    read_sample_table,
    windows,
)


@pytest.mark.parametrize("similarity", [0.2, 0.5, 0.9])
def test_lsh_band_count_is_minimal_for_false_negative_rate(similarity):
    n_bands = min_lsh_bands(similarity, 2, 1e-6)
    assert (1 - similarity**2) ** n_bands <= 1e-6 < (1 - similarity**2) ** (n_bands - 1)


def test_each_standard_template_matches_its_license():
    templates = standard_templates()
    texts = [
        f"{generate_text(i, i)}\n * {text.upper().replace(' ', '\n * ')}"
        for i, (_, text) in enumerate(templates)
    ]
    expected = [
        [(name, 1.0, i, i + len(plain_words(text)))]
        for i, (name, text) in enumerate(templates)
    ]
    assert LicenseIndex().find(pa.array(texts)) == expected


def test_distinguishes_similar_notices():
    gpl_clause = "General Public License as published by the Free Software Foundation; either version"
    templates = dict(standard_templates())
    notices = {
        f"under the GNU Lesser {gpl_clause} 2 of the License": ["LGPL-2.0"],
        f"under the GNU Library {gpl_clause} 2 of the License": ["LGPL-2.0"],
        f"under the GNU {gpl_clause} 2 of the License": ["GPL-2.0"],
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nor else": ["MIT", "Apache-2.0"],
        "SPDX-License-Identifier: MIT-0. SPDX-License-Identifier: cc-by-sa-3.0-DE": [
            "MIT-0",
            "cc-by-sa-3.0-DE",
        ],
        "/* spdx-license-identifier: (gpl-2.0+ with A-note) AND (isc) */": [
            "gpl-2.0+ WITH A-note",
            "ISC",
        ],
        "an SPDX-License-Identifier line": [],
        "SPDX-License-Identifier:": [],
        f"Copyright 2020 Made Up\n{templates['BSD-3-Clause'].replace('the copyright holder', 'Made Up')}": [
            "BSD-3-Clause"
        ],
        f"{templates['Apache-2.0'].partition('APPENDIX')[0]} {generate_text(50, 1)} {templates['Zlib']}": [
            "Apache-2.0",
            "Zlib",
        ],
    }
    actual = LicenseIndex().find(pa.array(list(notices)))
    assert [[match[0] for match in matches] for matches in actual] == list(
        notices.values()
    )


def test_edited_notices_match_brute_force_containment():
    rng = random.Random(0)
    templates = [
        (f"made-up-{size}", generate_text(size, size))
        for size in (3, 9, 30, 37, 68, 150, 400)
    ]
    texts, expected = [], []
    for i in range(400):
        name, template = rng.choice(templates)
        words = template.split()
        for _ in range(rng.randint(0, len(words) // 12)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["edit"] * rng.randint(
                0, 1
            )
        texts.append(
            f"{generate_text(rng.randrange(200), 1_000 + i)} {' '.join(words)} {generate_text(i % 3, i)}"
        )
        shingle_size = min(5, len(template.split()))
        shingles = set(windows(template.split(), shingle_size))
        containment = len(
            shingles.intersection(windows(texts[-1].split(), shingle_size))
        ) / len(shingles)
        expected.append([(name, containment)] if containment >= 0.8 else [])
    assert 50 < sum(map(bool, expected)) < 390
    assert [
        [match[:2] for match in matches]
        for matches in LicenseIndex(templates).find(pa.array(texts))
    ] == expected


def test_scan_handles_edge_cases_and_empty_input(spark):
    dual_license_text = (
        f"All rights reserved. {generate_text(50_000, 0)} SPDX-License-Identifier: MIT"
    )
    pairs = [
        *odd_documents(),
        (1, "released under the"),
        (2, "MIT license"),
        (None, dual_license_text),
        (None, dual_license_text),
    ]
    scanned_df = scan_licenses(documents(spark, pairs, clashing=True))
    expected = [
        (
            doc_id,
            ("LicenseRef-All-Rights-Reserved", "MIT") * (text == dual_license_text),
        )
        for doc_id, text in pairs
    ]
    assert collect_multiset(scanned_df, "doc_id", "licenses") == Counter(expected)
    assert scan_licenses(documents(spark, [])).count() == 0


def test_license_report_detects_notices_in_sample_documents(spark, medium_dir):
    license_phrases = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }

    def normalize(text):
        return f" {' '.join(plain_words(text))} "

    expected = [
        (
            doc_id,
            ",".join(
                name
                for name, phrase in license_phrases.items()
                if normalize(phrase) in normalize(text)
            ),
        )
        for doc_id, text in read_sample_table(medium_dir, "documents", "doc_id", "text")
    ]
    assert len({licenses for _, licenses in expected}) > 4
    assert collect_multiset(
        jobs.license_report(spark, medium_dir), "doc_id", "licenses"
    ) == Counter(expected)
