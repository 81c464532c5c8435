"""Signature rules for license detection.

Each pattern is a regular expression over a text's lowercase words, joined by single spaces, and always matches whole
words. Punctuation is stripped first, so ``GPL-2.0`` becomes ``gpl 2 0``. Every match of a rule must contain one of
its keywords. Labels follow the SPDX license list, in lowercase, and name the family when no version is given.
"""

from __future__ import annotations

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Confidence level of a detection, from a passing mention (lowest) to a machine-readable tag (highest)."""

    HINT = 1
    NAME = 2
    NOTICE = 3
    VERSION = 4
    WORDING = 5
    TAG = 6


class Rule(NamedTuple):
    label: str
    priority: Priority
    pattern: str
    keywords: tuple[str, ...]


def _keyword_rules(keywords: str, *signatures: tuple[str, Priority, str]) -> list[Rule]:
    return [Rule(*signature, tuple(keywords.split())) for signature in signatures]


HINT, NAME, NOTICE, VERSION, WORDING, TAG = Priority

_LICENSE = "licen[sc]e"
_LICENSED_UNDER = "(?:licen[sc]ed|released|distributed|published|available|provided) under (?:the terms of )?(?:the |an? )?"
_VERSION_PREFIX = "(?:version |v ?)?"
_SPDX = "spdx license identifier"
_FSF = "as published by the free software foundation (?:either )?version"
_OR_LATER = "or (?:at your option )?(?:any )?later(?: version)?"
_CC = "creative commons attribution"

# Unversioned names of the three most common licenses.
PLAIN_NAMES = (
    *_keyword_rules("mit", ("mit", NAME, "mit license")),
    *_keyword_rules("apache", ("apache", NAME, "apache license")),
    *_keyword_rules("license", ("gpl", NAME, "general public license")),
)

PERMISSIVE = (
    *_keyword_rules(
        "mit",
        ("mit", NAME, "mit (?:licence|licen[sc]ed)"),
        ("mit", NAME, f"mit (?:style|x11|expat) {_LICENSE}"),
        ("mit", NAME, "(?:licencia|licence|licenza|licença) mit"),
        ("mit", NOTICE, f"{_LICENSED_UNDER}mit(?: {_LICENSE})?"),
        ("mit", NOTICE, "unter der mit lizenz"),
        ("mit", TAG, f"{_SPDX} mit"),
        ("mit", TAG, "opensource org licenses? mit"),
        ("mit-0", VERSION, "mit no attribution"),
        ("mit-0", TAG, f"{_SPDX} mit 0"),
    ),
    *_keyword_rules(
        "apache",
        ("apache", NAME, "apache (?:licence|licen[sc]ed|lizenz)"),
        ("apache", NAME, f"apache software {_LICENSE}"),
        ("apache", NAME, "(?:licencia|licence|licenza|licença) apache"),
        ("apache", NOTICE, f"{_LICENSED_UNDER}apache(?: {_LICENSE})?"),
        (
            "apache-1.0",
            VERSION,
            f"apache (?:software )?(?:{_LICENSE} ){_VERSION_PREFIX}1 0",
        ),
        (
            "apache-1.1",
            VERSION,
            f"apache (?:software )?(?:{_LICENSE} ){_VERSION_PREFIX}1 1",
        ),
        (
            "apache-1.1",
            WORDING,
            "includes software developed by the apache software foundation",
        ),
        (
            "apache-2.0",
            VERSION,
            f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
        ),
        ("apache-2.0", VERSION, f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
        ("apache-2.0", VERSION, f"{_LICENSED_UNDER}apache {_VERSION_PREFIX}2(?: 0)?"),
        (
            "apache-2.0",
            WORDING,
            "licensed to the apache software foundation asf under one or more contributor",
        ),
        ("apache-2.0", TAG, "apache org licenses license 2 0"),
        ("apache-2.0", TAG, f"{_SPDX} apache 2 0"),
    ),
    *_keyword_rules(
        "bsd",
        ("bsd", NAME, f"bsd (?:style |like )?{_LICENSE}d?"),
        ("bsd", NOTICE, f"{_LICENSED_UNDER}bsd(?: {_LICENSE})?"),
        ("0bsd", VERSION, "bsd zero clause|zero clause bsd"),
        ("bsd-1-clause", VERSION, "bsd (?:1|one) clause"),
        ("bsd-2-clause", VERSION, "bsd (?:2|two) clause|(?:2|two) clause bsd"),
        ("bsd-2-clause", VERSION, f"simplified bsd(?: {_LICENSE})?"),
        ("bsd-2-clause", TAG, f"{_SPDX} bsd 2 clause"),
        ("bsd-2-clause-patent", TAG, f"(?:{_SPDX} )?bsd 2 clause (?:plus )?patent"),
        ("bsd-3-clause", VERSION, "bsd (?:3|three) clause|(?:3|three) clause bsd"),
        ("bsd-3-clause", VERSION, f"(?:new|modified|revised) bsd {_LICENSE}"),
        ("bsd-3-clause", TAG, f"{_SPDX} bsd 3 clause"),
        ("bsd-3-clause-clear", VERSION, f"clear bsd {_LICENSE}"),
        ("bsd-4-clause", VERSION, "bsd (?:4|four) clause|(?:4|four) clause bsd"),
        ("bsd-4-clause", VERSION, f"(?:original|old) bsd {_LICENSE}"),
    ),
    *_keyword_rules(
        "redistribution redistributions",
        (
            "bsd",
            WORDING,
            "redistribution and use in source and binary forms with or without modification",
        ),
        (
            "bsd",
            WORDING,
            "redistributions of source code must retain the above copyright notice",
        ),
        (
            "bsd",
            WORDING,
            "redistributions in binary form must reproduce the above copyright notice",
        ),
    ),
    *_keyword_rules(
        "endorse",
        (
            "bsd-3-clause",
            WORDING,
            "be used to endorse or promote products derived from this software",
        ),
    ),
    *_keyword_rules(
        "advertising",
        (
            "bsd-4-clause",
            WORDING,
            "all advertising materials mentioning features or use of this",
        ),
    ),
    *_keyword_rules(
        "permission",
        (
            "mit",
            WORDING,
            "permission is hereby granted free of charge to any person obtaining a copy",
        ),
        (
            "mit",
            WORDING,
            "this permission notice shall be included in all copies or substantial portions",
        ),
        (
            "isc",
            WORDING,
            "permission to use copy modify and(?: or)? distribute this software for any purpose with or",
        ),
        (
            "hpnd",
            WORDING,
            "permission to use copy modify and distribute this software and its documentation for any",
        ),
        (
            "bsl-1.0",
            WORDING,
            "permission is hereby granted free of charge to any person or organization obtaining",
        ),
        (
            "zlib",
            WORDING,
            "permission is granted to anyone to use this software for any purpose including commercial",
        ),
        (
            "gfdl",
            WORDING,
            "permission is granted to copy distribute and or modify this document under the terms",
        ),
        ("fsful", WORDING, "gives unlimited permission to copy (?:and or )?distribute"),
        (
            "proprietary",
            NOTICE,
            r"may not be (?:copied|reproduced)(?: \w+){0,12} without(?: \w+){0,4} permission",
        ),
    ),
    *_keyword_rules(
        "isc",
        ("isc", NAME, f"isc {_LICENSE}d?"),
        ("isc", NOTICE, f"{_LICENSED_UNDER}isc(?: {_LICENSE})?"),
        ("isc", TAG, f"{_SPDX} isc"),
    ),
    *_keyword_rules(
        "zlib",
        ("zlib", NAME, f"zlib (?:libpng )?{_LICENSE}"),
        ("zlib", TAG, f"{_SPDX} zlib"),
    ),
    *_keyword_rules(
        "misrepresented",
        ("zlib", WORDING, "the origin of this software must not be misrepresented"),
    ),
    *_keyword_rules(
        "boost bsl",
        ("bsl-1.0", VERSION, f"boost software {_LICENSE}(?: {_VERSION_PREFIX}1 0)?"),
        ("bsl-1.0", TAG, "boost org license 1 0 txt"),
        ("bsl-1.0", TAG, f"{_SPDX} bsl 1 0"),
    ),
    *_keyword_rules(
        "artistic",
        ("artistic", NOTICE, f"{_LICENSED_UNDER}(?:perl )?artistic {_LICENSE}"),
        ("artistic-1.0", VERSION, f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
        ("artistic-2.0", VERSION, f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ),
    *_keyword_rules(
        "perl", ("artistic", WORDING, "under the same terms as perl(?: 5)? itself")
    ),
    *_keyword_rules(
        "license licence",
        ("afl", NAME, f"academic free {_LICENSE}"),
        ("afl-3.0", VERSION, f"academic free {_LICENSE} (?:afl )?{_VERSION_PREFIX}3 0"),
        ("blueoak-1.0.0", NAME, f"blue oak model {_LICENSE}"),
        ("curl", NOTICE, f"{_LICENSED_UNDER}curl {_LICENSE}"),
        ("ecl-2.0", VERSION, f"educational community {_LICENSE} {_VERSION_PREFIX}2 0"),
        ("efl", NAME, f"eiffel forum {_LICENSE}"),
        ("bsd-3-clause", NAME, f"eclipse distribution {_LICENSE}"),
        ("bsd-2-clause", NAME, f"(?:freebsd|netbsd) {_LICENSE}"),
        ("ftl", NAME, f"freetype (?:project )?{_LICENSE}"),
        ("icu", NAME, f"icu {_LICENSE}"),
        ("ijg", NAME, f"independent jpeg group {_LICENSE}"),
        ("imagemagick", NAME, f"imagemagick {_LICENSE}"),
        ("libpng", NAME, f"(?:libpng|png reference library) {_LICENSE}"),
        ("lppl", NAME, f"latex project public {_LICENSE}"),
        ("mit", NAME, f"expat {_LICENSE}"),
        ("ms-pl", NAME, f"microsoft public {_LICENSE}"),
        ("mulanpsl", NAME, f"mulan permissive software {_LICENSE}"),
        ("ncsa", NAME, f"ncsa (?:open source )?{_LICENSE}"),
        ("oldap", NAME, f"openldap public {_LICENSE}"),
        ("openssl", NAME, f"(?:openssl|ssleay) {_LICENSE}"),
        ("php", NAME, f"php {_LICENSE}"),
        ("php-3.01", VERSION, f"version 3 01 of the php {_LICENSE}"),
        ("postgresql", NAME, f"postgresql {_LICENSE}"),
        ("psf-2.0", NAME, f"(?:python software foundation|psf) {_LICENSE}"),
        ("ruby", NAME, f"ruby (?:s )?{_LICENSE}"),
        ("tcl", NAME, f"tcl (?:tk )?{_LICENSE}"),
        ("unicode", NAME, f"unicode (?:inc )?{_LICENSE}"),
        ("upl-1.0", NAME, f"universal permissive {_LICENSE}"),
        ("vim", NAME, f"vim {_LICENSE}"),
        (
            "w3c",
            NAME,
            f"w3c (?:software )?(?:and )?(?:document )?(?:notice and )?{_LICENSE}",
        ),
        ("x11", NAME, f"x11 {_LICENSE}"),
        ("zpl", NAME, f"zope public {_LICENSE}"),
        (
            "apache-2.0",
            WORDING,
            f"see the {_LICENSE} for the specific language governing permissions",
        ),
    ),
    *_keyword_rules(
        "evil", ("json", WORDING, "the software shall be used for good not evil")
    ),
    *_keyword_rules(
        "royalty",
        (
            "fsfap",
            WORDING,
            "are permitted in any medium without royalty provided the copyright notice",
        ),
    ),
)

COPYLEFT = (
    *_keyword_rules(
        "license licence",
        ("gpl", NAME, "general public licence"),
        ("gpl", NAME, f"gnu (?:general )?public {_LICENSE}"),
        ("gpl", NOTICE, f"{_LICENSED_UNDER}gnu general public {_LICENSE}"),
        (
            "gpl",
            NOTICE,
            f"should have received a copy of the gnu general public {_LICENSE}",
        ),
        (
            "gpl-1.0",
            VERSION,
            f"(?:gnu )?general public {_LICENSE} (?:gpl )?{_VERSION_PREFIX}1(?: 0)?",
        ),
        (
            "gpl-2.0",
            VERSION,
            f"(?:gnu )?general public {_LICENSE} (?:gpl )?{_VERSION_PREFIX}2(?: 0)?",
        ),
        ("gpl-2.0", VERSION, f"version 2 of the gnu general public {_LICENSE}"),
        ("gpl-2.0", WORDING, f"gnu general public {_LICENSE} {_FSF} 2"),
        (
            "gpl-2.0-or-later",
            WORDING,
            f"gnu general public {_LICENSE} {_FSF} 2 (?:of the {_LICENSE} )?{_OR_LATER}",
        ),
        (
            "gpl-3.0",
            VERSION,
            f"(?:gnu )?general public {_LICENSE} (?:gpl )?{_VERSION_PREFIX}3(?: 0)?",
        ),
        ("gpl-3.0", VERSION, f"version 3 of the gnu general public {_LICENSE}"),
        ("gpl-3.0", WORDING, f"gnu general public {_LICENSE} {_FSF} 3"),
        (
            "gpl-3.0-or-later",
            WORDING,
            f"gnu general public {_LICENSE} {_FSF} 3 (?:of the {_LICENSE} )?{_OR_LATER}",
        ),
        ("lgpl", NAME, f"(?:gnu )?(?:lesser|library) general public {_LICENSE}"),
        ("lgpl", NAME, f"(?:gnu lesser|lesser gnu) (?:general )?public {_LICENSE}"),
        (
            "lgpl-2.0",
            VERSION,
            f"(?:gnu )?(?:lesser|library) general public {_LICENSE} (?:{_FSF} |{_VERSION_PREFIX})2(?: 0)?",
        ),
        (
            "lgpl-2.1",
            VERSION,
            f"(?:gnu )?lesser general public {_LICENSE} (?:{_FSF} |{_VERSION_PREFIX})2 1",
        ),
        (
            "lgpl-3.0",
            VERSION,
            f"(?:gnu )?lesser general public {_LICENSE} (?:{_FSF} |{_VERSION_PREFIX})3(?: 0)?",
        ),
        ("agpl", NAME, f"(?:gnu )?affero (?:general )?public {_LICENSE}"),
        (
            "agpl-1.0",
            VERSION,
            f"(?:gnu )?affero general public {_LICENSE} {_VERSION_PREFIX}1(?: 0)?",
        ),
        (
            "agpl-3.0",
            VERSION,
            f"(?:gnu )?affero general public {_LICENSE} (?:{_FSF} |{_VERSION_PREFIX})3(?: 0)?",
        ),
        ("gfdl", NAME, f"(?:gnu )?free documentation {_LICENSE}"),
        (
            "gfdl-1.2",
            VERSION,
            f"(?:gnu )?free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
        ),
        (
            "gfdl-1.3",
            VERSION,
            f"(?:gnu )?free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
        ),
        ("apsl", NAME, f"apple public source {_LICENSE}"),
        ("cddl", NAME, f"common development and distribution {_LICENSE}"),
        ("cern-ohl", NAME, f"cern open hardware {_LICENSE}"),
        ("cpal-1.0", NAME, f"common public attribution {_LICENSE}"),
        ("cpl-1.0", NAME, f"common public {_LICENSE}"),
        ("eupl", NAME, f"european union public {_LICENSE}"),
        ("ipl-1.0", NAME, f"ibm public {_LICENSE}"),
        ("ms-rl", NAME, f"microsoft reciprocal {_LICENSE}"),
        ("npl", NAME, f"netscape public {_LICENSE}"),
        ("osl", NAME, f"open software {_LICENSE}"),
        ("osl-3.0", VERSION, f"open software {_LICENSE} (?:osl )?{_VERSION_PREFIX}3 0"),
        ("qpl-1.0", NAME, f"q public {_LICENSE}"),
        ("rpl", NAME, f"reciprocal public {_LICENSE}"),
        ("sleepycat", NAME, f"sleepycat (?:public )?{_LICENSE}"),
    ),
    *_keyword_rules(
        "gpl gplv2 gplv3 gpl2 gpl3",
        ("gpl", HINT, "gnu gpl"),
        ("gpl", NAME, f"gpl (?:{_LICENSE}d?|lizenz)"),
        ("gpl", NOTICE, f"{_LICENSED_UNDER}(?:gnu )?gpl"),
        ("gpl-2.0", VERSION, f"gpl(?: {_VERSION_PREFIX}|v?)2(?: 0)?(?: only)?"),
        (
            "gpl-2.0-or-later",
            VERSION,
            f"gpl(?: {_VERSION_PREFIX}|v?)2(?: 0)? {_OR_LATER}",
        ),
        ("gpl-3.0", VERSION, f"gpl(?: {_VERSION_PREFIX}|v?)3(?: 0)?(?: only)?"),
        (
            "gpl-3.0-or-later",
            VERSION,
            f"gpl(?: {_VERSION_PREFIX}|v?)3(?: 0)? {_OR_LATER}",
        ),
        ("gpl-2.0", TAG, f"{_SPDX} gpl 2 0(?: only)?"),
        ("gpl-2.0-or-later", TAG, f"{_SPDX} gpl 2 0 or later"),
        ("gpl-3.0", TAG, f"{_SPDX} gpl 3 0(?: only)?"),
        ("gpl-3.0-or-later", TAG, f"{_SPDX} gpl 3 0 or later"),
    ),
    *_keyword_rules(
        "gnu",
        ("gpl", NAME, "licence publique générale gnu"),
        ("gpl", NAME, "licencia pública general (?:de )?gnu"),
        ("gpl", NAME, "gnu general public lizenz"),
        ("gfdl", NAME, "gnu lizenz für freie dokumentation"),
        ("gfdl", NAME, "licence de documentation libre gnu"),
        ("gfdl", HINT, "gnu fdl"),
    ),
    *_keyword_rules(
        "lgpl lgplv2 lgplv3",
        ("lgpl", HINT, "(?:gnu )?lgpl"),
        ("lgpl-2.0", VERSION, f"lgpl(?: {_VERSION_PREFIX}|v)2(?: 0)?"),
        ("lgpl-2.1", VERSION, f"lgpl(?: {_VERSION_PREFIX}|v)2 1"),
        ("lgpl-3.0", VERSION, f"lgpl(?: {_VERSION_PREFIX}|v)3(?: 0)?"),
        ("lgpl-2.1", TAG, f"{_SPDX} lgpl 2 1"),
        ("lgpl-3.0", TAG, f"{_SPDX} lgpl 3 0"),
    ),
    *_keyword_rules(
        "agpl agplv3",
        ("agpl", HINT, "(?:gnu )?agpl"),
        ("agpl-3.0", VERSION, f"agpl(?: {_VERSION_PREFIX}|v)3(?: 0)?"),
        ("agpl-3.0", TAG, f"{_SPDX} agpl 3 0"),
    ),
    *_keyword_rules(
        "mozilla",
        ("mpl", NAME, f"mozilla public {_LICENSE}"),
        ("mpl-1.1", VERSION, f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
        ("mpl-2.0", VERSION, f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
        ("mpl-2.0", TAG, "mozilla org (?:en us )?mpl 2 0"),
    ),
    *_keyword_rules(
        "mpl",
        ("mpl-1.1", VERSION, f"mpl {_VERSION_PREFIX}1 1"),
        ("mpl-2.0", VERSION, f"mpl {_VERSION_PREFIX}2 0"),
        ("mpl-2.0", WORDING, "if a copy of the mpl was not distributed with this file"),
        ("mpl-2.0", TAG, f"{_SPDX} mpl 2 0"),
    ),
    *_keyword_rules(
        "eclipse epl",
        ("epl", NAME, f"eclipse public {_LICENSE}"),
        ("epl-1.0", VERSION, f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}1 0"),
        ("epl-2.0", VERSION, f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}2 0"),
        ("epl-1.0", TAG, "eclipse org legal epl v10"),
        ("epl-2.0", TAG, f"(?:{_SPDX}|eclipse org legal) epl 2 0"),
    ),
    *_keyword_rules(
        "cddl",
        ("cddl-1.0", VERSION, f"cddl {_VERSION_PREFIX}1 0"),
        ("cddl-1.1", VERSION, f"cddl {_VERSION_PREFIX}1 1"),
    ),
    *_keyword_rules(
        "eupl",
        ("eupl-1.1", VERSION, f"eupl {_VERSION_PREFIX}1 1"),
        ("eupl-1.2", VERSION, f"eupl {_VERSION_PREFIX}1 2"),
    ),
    *_keyword_rules(
        "cecill",
        ("cecill", NAME, f"cecill {_LICENSE}|licence cecill"),
        ("cecill-2.1", VERSION, f"cecill {_VERSION_PREFIX}2 1"),
        ("cecill-b", VERSION, "cecill b"),
        ("cecill-c", VERSION, "cecill c"),
    ),
)

CONTENT_AND_DATA = (
    *_keyword_rules(
        "cc",
        ("cc-by", NOTICE, f"{_LICENSED_UNDER}cc by"),
        ("cc-by", VERSION, f"cc by (?:[1-4] [05]|{_LICENSE})"),
        ("cc-by-sa", VERSION, "cc by sa(?: [1-4] [05])?"),
        ("cc-by-nd", VERSION, "cc by nd(?: [1-4] [05])?"),
        ("cc-by-nc", VERSION, "cc by nc(?: [1-4] [05])?"),
        ("cc-by-nc-sa", VERSION, "cc by nc sa(?: [1-4] [05])?"),
        ("cc-by-nc-nd", VERSION, "cc by nc nd(?: [1-4] [05])?"),
        ("cc0-1.0", NAME, "cc zero"),
    ),
    *_keyword_rules(
        "commons",
        ("creative-commons", HINT, "creative commons"),
        (
            "creative-commons",
            NAME,
            f"creative commons (?:{_LICENSE}|lizenz)|(?:licence|licencia) creative commons",
        ),
        ("cc-by", VERSION, f"{_CC}(?: [1-4] [05])?"),
        ("cc-by-sa", VERSION, f"{_CC} share ?alike"),
        ("cc-by-nd", VERSION, f"{_CC} no ?deriv(?:s|atives|ative works)"),
        ("cc-by-nc", VERSION, f"{_CC} non ?commercial"),
        ("cc-by-nc-sa", VERSION, f"{_CC} non ?commercial share ?alike"),
        (
            "cc-by-nc-nd",
            VERSION,
            f"{_CC} non ?commercial no ?deriv(?:s|atives|ative works)",
        ),
        ("cc-by-sa", VERSION, f"{_CC} partage dans les mêmes conditions"),
        (
            "cc-by",
            VERSION,
            "creative commons (?:namensnennung|atribución|reconocimiento|paternité)",
        ),
        (
            "cc-by-sa",
            VERSION,
            "creative commons namensnennung weitergabe unter gleichen bedingungen",
        ),
        (
            "cc-by-sa",
            VERSION,
            "creative commons (?:atribución|reconocimiento) compartir ?igual",
        ),
        ("cc-by-nc", VERSION, "creative commons namensnennung nicht ?kommerziell"),
        (
            "cc-by-nc",
            VERSION,
            "creative commons (?:atribución|reconocimiento) no ?comercial",
        ),
        ("cc0-1.0", VERSION, "creative commons (?:zero|cc0)"),
        ("odc-by-1.0", NAME, f"open data commons attribution {_LICENSE}"),
        (
            "commons-clause",
            NAME,
            f"commons clause (?:{_LICENSE} )?(?:condition|restriction)",
        ),
    ),
    *_keyword_rules(
        "creativecommons",
        ("cc-by", TAG, "creativecommons org licenses by"),
        ("cc-by-sa", TAG, "creativecommons org licenses by sa"),
        ("cc-by-nd", TAG, "creativecommons org licenses by nd"),
        ("cc-by-nc", TAG, "creativecommons org licenses by nc"),
        ("cc-by-nc-sa", TAG, "creativecommons org licenses by nc sa"),
        ("cc-by-nc-nd", TAG, "creativecommons org licenses by nc nd"),
        ("cc0-1.0", TAG, "creativecommons org publicdomain zero"),
        ("public-domain", TAG, "creativecommons org publicdomain mark"),
    ),
    *_keyword_rules(
        "license licence",
        ("cdla-permissive", NAME, f"community data {_LICENSE} agreement permissive"),
        ("cdla-sharing", NAME, f"community data {_LICENSE} agreement sharing"),
        ("etalab-2.0", NAME, "licence ouverte(?: open licence)?"),
        ("lal", NAME, f"free art {_LICENSE}|licence art libre"),
        ("odbl-1.0", NAME, f"open database {_LICENSE}"),
        ("ofl", NAME, f"(?:sil )?open font {_LICENSE}"),
        ("ofl-1.1", VERSION, f"(?:sil )?open font {_LICENSE} {_VERSION_PREFIX}1 1"),
        ("ogl", NAME, f"open government {_LICENSE}"),
        ("opubl-1.0", NAME, f"open publication {_LICENSE}"),
        ("pddl-1.0", VERSION, f"public domain dedication (?:and )?{_LICENSE}"),
    ),
    *_keyword_rules("datenlizenz", ("dl-de", NAME, "datenlizenz deutschland")),
)

PUBLIC_DOMAIN = (
    *_keyword_rules(
        "domain",
        (
            "public-domain",
            NOTICE,
            "(?:released|placed|put) in(?:to)? the public domain",
        ),
        ("public-domain", NOTICE, "dedicated to the public domain"),
        (
            "public-domain",
            NOTICE,
            "this (?:work|file|code|software|text|image) is in the public domain",
        ),
        (
            "unlicense",
            WORDING,
            "free and unencumbered software released into the public domain",
        ),
    ),
    *_keyword_rules(
        "cc0",
        (
            "cc0-1.0",
            VERSION,
            f"cc0 (?:1 0|{_LICENSE}|public domain)|{_LICENSED_UNDER}cc0",
        ),
    ),
    *_keyword_rules(
        "waived",
        (
            "cc0-1.0",
            WORDING,
            "has waived all copyright and related or neighboring rights",
        ),
    ),
    *_keyword_rules(
        "unlicense",
        ("unlicense", NAME, "the unlicense"),
        ("unlicense", TAG, f"{_SPDX} unlicense|unlicense org"),
    ),
    *_keyword_rules("wtfpl", ("wtfpl", NAME, "wtfpl")),
    *_keyword_rules("beer beerware", ("beerware", NAME, f"beer ?ware {_LICENSE}")),
    *_keyword_rules(
        "blessing",
        ("blessing", WORDING, "in place of a legal notice here is a blessing"),
    ),
)

RESTRICTED = (
    *_keyword_rules(
        "license licence",
        ("busl-1.1", NAME, f"business source {_LICENSE}"),
        ("elastic-2.0", VERSION, f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
        ("fsl", NAME, f"functional source {_LICENSE}"),
        ("openrail", NAME, f"(?:open ?rail(?: m)?|responsible ai) {_LICENSE}"),
        (
            "polyform",
            NAME,
            f"polyform (?:noncommercial|shield|strict|small business|free trial) {_LICENSE}",
        ),
        ("sspl-1.0", NAME, f"server side public {_LICENSE}"),
        ("proprietary", NAME, f"end user {_LICENSE} agreement"),
        (
            "proprietary",
            NOTICE,
            f"{_LICENSED_UNDER}(?:commercial|proprietary) {_LICENSE}",
        ),
    ),
    *_keyword_rules("reserved", ("all-rights-reserved", NOTICE, "all rights reserved")),
    *_keyword_rules(
        "vorbehalten", ("all-rights-reserved", NOTICE, "alle rechte vorbehalten")
    ),
    *_keyword_rules(
        "voorbehouden", ("all-rights-reserved", NOTICE, "alle rechten voorbehouden")
    ),
    *_keyword_rules(
        "réservés", ("all-rights-reserved", NOTICE, "tous droits réservés")
    ),
    *_keyword_rules(
        "reservados",
        (
            "all-rights-reserved",
            NOTICE,
            "todos (?:los derechos|os direitos) reservados",
        ),
    ),
    *_keyword_rules(
        "riservati",
        ("all-rights-reserved", NOTICE, "tutti i diritti (?:sono )?riservati"),
    ),
    *_keyword_rules(
        "confidential",
        (
            "proprietary",
            NOTICE,
            "proprietary and confidential|confidential and proprietary",
        ),
    ),
    *_keyword_rules(
        "prohibited",
        (
            "proprietary",
            NOTICE,
            r"unauthori[sz]ed (?:copying|reproduction)(?: \w+){0,12} prohibited",
        ),
    ),
    *_keyword_rules(
        "reproduced", ("proprietary", NOTICE, r"no part of this \w+ may be reproduced")
    ),
    *_keyword_rules(
        "commercial noncommercial",
        (
            "non-commercial",
            NOTICE,
            "for (?:personal (?:and |or )?)?non ?commercial (?:use|purposes) only",
        ),
        ("non-commercial", NOTICE, "not (?:be used )?for commercial (?:use|purposes)"),
    ),
)

RULES = (
    *PLAIN_NAMES,
    *PERMISSIVE,
    *COPYLEFT,
    *CONTENT_AND_DATA,
    *PUBLIC_DOMAIN,
    *RESTRICTED,
)
