"""Templates for common licenses: full texts, and the notices that grant or reference them.

Phrases in double braces distinguish similar licenses and are required for a template to match.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from strikelens.llm.columns import typed_literal

# Verbatim license texts, one file per SPDX identifier.
LICENSE_TEXTS_DIR = Path(__file__).with_name("license_texts")

# Each GNU license's version, followed by its name variants.
_GNU_LICENSES = {
    "GPL-1.0": ("1", "General Public"),
    "GPL-2.0": ("2", "General Public"),
    "GPL-3.0": ("3", "General Public"),
    "LGPL-2.0": ("2", "Library General Public", "Lesser General Public"),
    "LGPL-2.1": ("2.1", "Lesser General Public"),
    "LGPL-3.0": ("3", "Lesser General Public"),
    "AGPL-3.0": ("3", "Affero General Public"),
    "GFDL-1.2": ("1.2", "Free Documentation"),
    "GFDL-1.3": ("1.3", "Free Documentation"),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _mark_required(phrase: str) -> str:
    return "{{" + phrase + "}}"


def _build_gnu_notices(name: str, version: str) -> list[str]:
    return [
        _mark_required(f"GNU {name} License, version {version}"),
        _mark_required(f"GNU {name} License v{version}"),
        f"under the terms of the {_mark_required(f'GNU {name} License')} as published by the Free "
        f"Software Foundation, either {_mark_required(f'version {version}')}",
    ]


# Standard notices and opening clauses, keyed by family of similar licenses, then SPDX identifier.
NOTICES = {
    "MIT": {
        "MIT": [
            "MIT License",
            "the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction",
        ],
        "MIT-0": ["MIT No Attribution"],
    },
    "Apache": {
        "Apache-2.0": [
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache 2.0 License",
            'Licensed under the {{Apache License, Version 2.0}} (the "License"); you may not use '
            "this file except in compliance with the License.",
        ],
    },
    "Artistic": {"Artistic-1.0-Perl": []},
    "BSD": {
        "BSD-2-Clause": [
            "BSD 2-Clause License",
            "and/or other materials provided with the {{distribution. THIS SOFTWARE}}",
        ],
        "BSD-3-Clause": [
            "BSD 3-Clause License",
            "nor the names of its contributors may be used to endorse or promote products derived "
            "from this software without specific prior written permission",
        ],
    },
    "ISC": {
        "ISC": [
            "ISC License",
            "the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies.",
        ],
    },
    "Mozilla": {
        "MPL-1.1": ["Mozilla Public License Version 1.1"],
        "MPL-2.0": [
            "Mozilla Public License Version 2.0",
            "This Source Code Form is subject to the terms of the "
            "{{Mozilla Public License, v. 2.0}}.",
        ],
    },
    "GNU": {
        spdx_id: [
            notice for name in names for notice in _build_gnu_notices(name, version)
        ]
        for spdx_id, (version, *names) in _GNU_LICENSES.items()
    },
    "Creative Commons": {
        f"CC-{code}-4.0": [
            f"CC {code} 4.0",
            _mark_required(f"Creative Commons {terms} 4.0") + " International",
        ]
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
    },
    "Public domain": {
        "CC0-1.0": ["CC0 1.0 Universal"],
        "Unlicense": [
            "This is free and unencumbered software released into the public domain."
        ],
    },
    "Proprietary": {"LicenseRef-All-Rights-Reserved": ["All rights reserved."]},
}


def load_standard_templates(spark: SparkSession) -> DataFrame:
    """Load ``NOTICES``, SPDX tags and full texts as ``family``, ``license`` and ``text`` columns."""
    full_texts = {
        file.stem: [file.read_text("utf-8")] for file in LICENSE_TEXTS_DIR.glob("*.txt")
    }
    rows = [
        {"family": family, "license": spdx_id, "text": text}
        for family, licenses in NOTICES.items()
        for spdx_id, notices in licenses.items()
        for text in [
            *notices,
            _mark_required(f"SPDX-License-Identifier: {spdx_id}"),
            *full_texts.get(spdx_id, []),
        ]
    ]
    templates = typed_literal(
        rows, "array<struct<family: string, license: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(templates))
