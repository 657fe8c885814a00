"""Templates for common license notices, labelled with their SPDX identifiers."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A license notice template and the keywords that a text must contain to match it."""

    license: str
    text: str
    key_words: str = ""


def _build_gnu_notices(spdx_id: str, name: str, version: str) -> list[Notice]:
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the GNU {name} Public License as published by the Free Software Foundation, either "
        f"version {version} of the License, or (at your option) any later version."
    )
    short_notice = f"licensed under the GNU {name} Public License, version {version}"
    return [
        Notice(spdx_id, text, f"GNU {name} {version}")
        for text in (header, short_notice)
    ]


def _build_creative_commons_notices(code: str, name: str) -> list[Notice]:
    notices = []
    for version, jurisdiction in _CREATIVE_COMMONS_VERSIONS.items():
        spdx_id = f"CC-{code}-{version}"
        title = f"{name if version == '4.0' else name.replace('Derivatives', 'Derivs')} {version}"
        sentence = f"This work is licensed under a Creative Commons {title} {jurisdiction} License."
        notices.append(Notice(spdx_id, sentence, f"Commons {title}"))
        notices.append(Notice(spdx_id, f"Licensed under {spdx_id}", spdx_id))
    return notices


_CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}
_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

_TEXT_NOTICES = (
    Notice(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    Notice("MIT", "Released under the MIT License", "MIT"),
    Notice(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        "Apache 2",
    ),
    Notice("Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache 2"),
    Notice("BSD-2-Clause", _BSD_TEXT),
    Notice(
        "BSD-3-Clause",
        f"{_BSD_TEXT} Neither the name of the copyright holder nor the names of its contributors may be "
        "used to endorse or promote products derived from this software without specific prior "
        "written permission.",
        "endorse",
    ),
    Notice(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Notice(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla 2",
    ),
    Notice(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    *_build_gnu_notices("GPL-2.0", "General", "2"),
    *_build_gnu_notices("GPL-3.0", "General", "3"),
    *_build_gnu_notices("LGPL-2.1", "Lesser General", "2.1"),
    *_build_gnu_notices("LGPL-3.0", "Lesser General", "3"),
    *_build_gnu_notices("AGPL-3.0", "Affero General", "3"),
    *_build_creative_commons_notices("BY", "Attribution"),
    *_build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    *_build_creative_commons_notices("BY-ND", "Attribution-NoDerivatives"),
    *_build_creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
    *_build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
)
_SPDX_NOTICES = tuple(
    Notice(spdx_id, f"SPDX-License-Identifier: {spdx_id}", f"SPDX {spdx_id}")
    for spdx_id in dict.fromkeys(notice.license for notice in _TEXT_NOTICES)
)

COMMON_NOTICES = (
    *_TEXT_NOTICES,
    *_SPDX_NOTICES,
    Notice("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
