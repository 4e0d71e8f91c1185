"""Templates for common licenses and license notices, keyed by label.

The wording comes from the public license texts. See ``automata`` for the template markup.
"""


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(name: str, *alternatives: str) -> str:
    return f'<<var;name="{name}";match="{"|".join(alternatives)}">>'


def _any_words(name: str, min_words: int, max_words: int) -> str:
    return f'<<var;name="{name}";words="{min_words},{max_words}">>'


_COPYRIGHT = _optional(f"Copyright {_any_words('year and holder', 1, 30)}")
_GRANTED = _one_of(
    "grant",
    "licensed",
    "licenced",
    "released",
    "distributed",
    "published",
    "provided",
    "available",
)
_UNDER = f"{_GRANTED} under {_optional('the terms of')} {_optional(_one_of('article', 'the', 'a', 'an'))}"
_LICENSE = _one_of("license", "license", "licence")

_MIT = f"""{_optional(f"{_optional('The')} MIT License {_optional('(MIT)')}")} {_COPYRIGHT}
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice {_optional("(including the next paragraph)")} shall be
included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
{_any_words("holder", 1, 20)} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""{_optional("ISC License")} {_COPYRIGHT}
Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {_any_words("holder", 1, 20)} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_any_words("holder", 1, 20)} BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = f"""{_COPYRIGHT}
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
{_any_words("bullet", 0, 1)} Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
{_any_words("bullet", 0, 1)} Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = f"""{_any_words("bullet", 0, 1)} Neither the name of {_any_words("holder", 1, 20)} nor the names of its
contributors may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = f"""THIS SOFTWARE IS PROVIDED BY {_any_words("holder", 1, 20)} "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {_any_words("holder", 1, 20)} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_UNLICENSE = """This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form
or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""


def _version(number: str) -> str:
    return _one_of("version", f"version {number}", f"v. {number}", f"v{number}", number)


def _gnu_templates(name: str, version: str) -> list[str]:
    """Build templates for a GNU license's standard file header and its short form."""
    header = f"""is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
    published by the Free Software Foundation, {_optional("either")} version {version} {_optional("of the License")}
    {_optional("or (at your option) any later version")}"""
    return [header, f"{_UNDER} {_optional('GNU')} {name}, {_version(version)}"]


def _creative_commons_templates(code: str, name: str) -> list[str]:
    variant = _one_of(
        "kind", f"CC {code}", f"Creative Commons {code}", f"Creative Commons {name}"
    )
    return [
        f"{_UNDER} {variant} {_version('4.0')} {_optional('International')} {_optional(_LICENSE)}"
    ]


TEMPLATES = {
    "agpl-3.0": _gnu_templates("Affero General Public License", "3"),
    "all-rights-reserved": [f"{_COPYRIGHT} All rights reserved."],
    "apache-2.0": [f"{_UNDER} Apache {_optional(_LICENSE)}, {_version('2.0')}"],
    "bsd-2-clause": [
        f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
        f"{_UNDER} BSD 2-Clause {_LICENSE}",
    ],
    "bsd-3-clause": [
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
        f"{_UNDER} BSD 3-Clause {_LICENSE}",
    ],
    "cc-by-4.0": _creative_commons_templates("BY", "Attribution"),
    "cc-by-nc-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "cc-by-nc-nd-4.0": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "cc-by-nc-sa-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "cc-by-nd-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "cc-by-sa-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "cc0-1.0": [
        f"{_UNDER} {_optional('Creative Commons')} CC0 {_optional('1.0')} {_optional('Universal')}"
    ],
    "gpl-2.0": _gnu_templates("General Public License", "2"),
    "gpl-3.0": _gnu_templates("General Public License", "3"),
    "isc": [_ISC, f"{_UNDER} ISC {_LICENSE}"],
    "lgpl-2.1": _gnu_templates("Lesser General Public License", "2.1"),
    "lgpl-3.0": _gnu_templates("Lesser General Public License", "3"),
    "mit": [_MIT, f"{_UNDER} MIT {_LICENSE}"],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        f"{_UNDER} Mozilla Public {_LICENSE}, {_version('2.0')}",
    ],
    "unlicense": [_UNLICENSE],
}
