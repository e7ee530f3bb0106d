"""License detection rules, matched against text normalized to lowercase words separated by single spaces.

For example, "GPL-2.0+" becomes `gpl 2 0`. In a signature, ` ... ` matches up to twelve arbitrary words.
A label has a version suffix only if the signature identifies the license version.
"""

from typing import NamedTuple


class SignatureKind(NamedTuple):
    """A signature category with its priority and confidence. When detections overlap, the higher priority wins."""

    name: str
    priority: int
    confidence: float


HINT = SignatureKind("hint", 1, 0.4)
PHRASE = SignatureKind("phrase", 2, 0.6)
NAME = SignatureKind("name", 3, 0.75)
URL = SignatureKind("address", 4, 0.85)
NOTICE = SignatureKind("notice", 5, 0.9)
TERMS = SignatureKind("terms", 6, 0.95)
TAG = SignatureKind("tag", 7, 1.0)


class Rule(NamedTuple):
    """A license signature, evaluated only on texts that contain one of its `keywords` as a whole word."""

    label: str
    kind: SignatureKind
    keywords: str
    signature: str

    @property
    def pattern(self) -> str:
        """The signature as a regular expression that matches whole words, including the leading space."""
        return " (?:" + self.signature.replace(" ... ", "(?: [^ ]+){0,12}? ") + ")(?= )"


LICENSE_PATTERN = "licen[cs]e"
LICENSED_UNDER_PATTERN = "(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the terms of )?(?:the |an? )?"
VERSION_PREFIX_PATTERN = "(?:version |ver |v ?)?"

# The three license names used by most license statements, regardless of the surrounding wording.
PHRASE_RULES = [
    Rule("mit", PHRASE, "license", "mit license"),
    Rule("apache", PHRASE, "apache", "apache license"),
    Rule("gpl", PHRASE, "license", "general public license"),
]

_LICENSE_KEYWORDS = "license licence"
_GRANT_KEYWORDS = "permission"

PERMISSIVE_RULES = [
    Rule(
        "mit",
        NOTICE,
        _LICENSE_KEYWORDS,
        f"{LICENSED_UNDER_PATTERN}(?:mit|expat) {LICENSE_PATTERN}",
    ),
    Rule("mit", NAME, "licence licensed licenced", "mit licen(?:ce|[cs]ed)"),
    Rule("mit", NAME, _LICENSE_KEYWORDS, f"(?:mit style|expat) {LICENSE_PATTERN}"),
    Rule("mit", URL, "opensource", "opensource org licenses? mit"),
    Rule(
        "mit",
        TERMS,
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    Rule(
        "mit",
        TERMS,
        _GRANT_KEYWORDS,
        "this permission notice shall be included in all copies or substantial portions",
    ),
    Rule("mit", NAME, "lizenz licence licencia", "mit lizenz|licen(?:ce|cia) mit"),
    Rule("mit-0", NAME, "attribution", "mit no attribution"),
    Rule("x11", NAME, "x11", f"x11 {LICENSE_PATTERN}"),
    Rule(
        "x11",
        TERMS,
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    Rule(
        "apache",
        NAME,
        "apache",
        f"apache (?:software {LICENSE_PATTERN}|licence|lizenz)|licen(?:ce|cia) apache",
    ),
    Rule(
        "apache-1.0",
        NAME,
        "apache",
        f"apache (?:software )?{LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}1 0",
    ),
    Rule(
        "apache-1.1",
        NAME,
        "apache",
        f"apache (?:software )?{LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}1 1",
    ),
    Rule(
        "apache-2.0",
        NAME,
        "apache",
        f"apache (?:software )?{LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}2(?: 0)?",
    ),
    Rule(
        "apache-2.0",
        NAME,
        "apache",
        f"apache {VERSION_PREFIX_PATTERN}2(?: 0)? {LICENSE_PATTERN}d?",
    ),
    Rule(
        "apache-2.0",
        NOTICE,
        "apache",
        f"{LICENSED_UNDER_PATTERN}apache (?:{LICENSE_PATTERN} )?{VERSION_PREFIX_PATTERN}2(?: 0)?",
    ),
    Rule("apache-2.0", URL, "apache", "apache org licenses license 2 0"),
    Rule(
        "apache-2.0",
        NOTICE,
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    Rule(
        "apache-2.0",
        TERMS,
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    Rule(
        "bsd",
        NAME,
        "bsd",
        f"bsd (?:style |like )?(?:{LICENSE_PATTERN}d?|lizenz)|licen(?:ce|cia) bsd",
    ),
    Rule(
        "bsd",
        TERMS,
        "redistribution",
        "redistribution and use in source and binary forms ... are permitted",
    ),
    Rule(
        "0bsd",
        NAME,
        "bsd 0bsd",
        f"(?:zero clause bsd|bsd zero clause|0bsd)(?: {LICENSE_PATTERN})?",
    ),
    Rule(
        "bsd-1-clause",
        NAME,
        "bsd",
        f"(?:bsd (?:1|one) clause|(?:1|one) clause bsd)(?: {LICENSE_PATTERN})?",
    ),
    Rule(
        "bsd-2-clause",
        NAME,
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {LICENSE_PATTERN})?",
    ),
    Rule(
        "bsd-2-clause",
        NAME,
        "bsd freebsd",
        f"(?:simplified bsd|freebsd) {LICENSE_PATTERN}",
    ),
    Rule("bsd-2-clause-patent", NAME, "bsd", "bsd 2 clause (?:plus )?patent"),
    Rule(
        "bsd-3-clause",
        NAME,
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {LICENSE_PATTERN})?",
    ),
    Rule(
        "bsd-3-clause", NAME, "bsd", f"(?:new|modified|revised) bsd {LICENSE_PATTERN}"
    ),
    Rule(
        "bsd-3-clause",
        TERMS,
        "endorse",
        "neither the name of ... contributors may be used to endorse or promote",
    ),
    Rule(
        "bsd-3-clause-clear",
        NAME,
        "bsd",
        f"clear bsd {LICENSE_PATTERN}|bsd 3 clause clear",
    ),
    Rule(
        "bsd-4-clause",
        NAME,
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {LICENSE_PATTERN})?",
    ),
    Rule("bsd-4-clause", NAME, "bsd", f"(?:original|old) bsd {LICENSE_PATTERN}"),
    Rule(
        "bsd-4-clause",
        TERMS,
        "mentioning",
        "all advertising materials mentioning features or use of this software",
    ),
    Rule("isc", NAME, "isc", f"isc {LICENSE_PATTERN}"),
    Rule(
        "isc",
        TERMS,
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    Rule("zlib", NAME, "zlib", f"zlib (?:libpng )?{LICENSE_PATTERN}"),
    Rule(
        "zlib",
        TERMS,
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    Rule(
        "libpng",
        NAME,
        "libpng png",
        f"(?:libpng|png reference library) {LICENSE_PATTERN}",
    ),
    Rule("bsl-1.0", NAME, "boost", f"boost software {LICENSE_PATTERN}"),
    Rule("bsl-1.0", URL, "boost", "boost org license 1 0 txt"),
    Rule(
        "bsl-1.0",
        TERMS,
        "hereby",
        "hereby granted free of charge to any person or organization obtaining a copy",
    ),
    Rule("ncsa", NAME, "ncsa", f"ncsa (?:open source )?{LICENSE_PATTERN}"),
    Rule("postgresql", NAME, "postgresql", f"postgresql {LICENSE_PATTERN}"),
    Rule(
        "postgresql",
        TERMS,
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    Rule(
        "psf",
        NAME,
        _LICENSE_KEYWORDS,
        f"(?:python software foundation|psf) {LICENSE_PATTERN}",
    ),
    Rule(
        "cnri-python", NAME, "cnri", f"cnri (?:python |open source )?{LICENSE_PATTERN}"
    ),
    Rule("php", NAME, "php", f"php {LICENSE_PATTERN}"),
    Rule(
        "php-3.01",
        NAME,
        "php",
        f"php {LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}3 01|version 3 01 of the php {LICENSE_PATTERN}",
    ),
    Rule("zend", NAME, "zend", f"zend (?:engine )?{LICENSE_PATTERN}"),
    Rule("ruby", NAME, "ruby", f"ruby (?:s )?{LICENSE_PATTERN}"),
    Rule("openssl", NAME, "openssl ssleay", f"(?:openssl|ssleay) {LICENSE_PATTERN}"),
    Rule(
        "openssl",
        TERMS,
        "openssl",
        "includes software developed by the openssl project",
    ),
    Rule("openldap", NAME, "openldap", f"openldap public {LICENSE_PATTERN}"),
    Rule("curl", NAME, "curl", f"curl {LICENSE_PATTERN}"),
    Rule("icu", NAME, "icu", f"icu {LICENSE_PATTERN}"),
    Rule("unicode", NAME, "unicode", f"unicode (?:inc )?{LICENSE_PATTERN}"),
    Rule(
        "w3c",
        NAME,
        "w3c",
        f"w3c software (?:and document )?(?:notice and )?{LICENSE_PATTERN}",
    ),
    Rule("hpnd", NAME, "disclaimer", "historical permission notice and disclaimer"),
    Rule("ftl", NAME, "freetype", f"freetype (?:project )?{LICENSE_PATTERN}"),
    Rule(
        "ijg", TERMS, "jpeg", "based in part on the work of the independent jpeg group"
    ),
    Rule("imagemagick", NAME, "imagemagick", f"imagemagick {LICENSE_PATTERN}"),
    Rule("tcl", NAME, "tcl", f"tcl (?:tk )?{LICENSE_PATTERN}"),
    Rule("vim", NAME, "vim", f"vim {LICENSE_PATTERN}"),
    Rule("zpl", NAME, "zope", f"zope public {LICENSE_PATTERN}"),
    Rule("afl", NAME, _LICENSE_KEYWORDS, f"academic free {LICENSE_PATTERN}"),
    Rule("ecl", NAME, _LICENSE_KEYWORDS, f"educational community {LICENSE_PATTERN}"),
    Rule("efl", NAME, "eiffel", f"eiffel forum {LICENSE_PATTERN}"),
    Rule("upl-1.0", NAME, "permissive", f"universal permissive {LICENSE_PATTERN}"),
    Rule("blueoak-1.0.0", NAME, "oak", f"blue oak model {LICENSE_PATTERN}"),
    Rule(
        "mulanpsl",
        NAME,
        "mulan",
        f"mulan (?:psl|permissive software {LICENSE_PATTERN})",
    ),
    Rule(
        "ms-pl", NAME, "microsoft", f"microsoft (?:public|permissive) {LICENSE_PATTERN}"
    ),
    Rule(
        "artistic",
        NAME,
        "artistic",
        f"(?:perl|clarified) artistic {LICENSE_PATTERN}|{LICENSED_UNDER_PATTERN}artistic {LICENSE_PATTERN}",
    ),
    Rule("artistic", NOTICE, "perl", "under the same terms as perl (?:5 )?itself"),
    Rule(
        "artistic-2.0",
        NAME,
        "artistic",
        f"(?:{LICENSED_UNDER_PATTERN})?artistic {LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}2(?: 0)?",
    ),
    Rule("json", TERMS, "evil", "the software shall be used for good not evil"),
    Rule(
        "fsfap",
        TERMS,
        "royalty",
        "copying and distribution of this file ... in any medium without royalty",
    ),
    Rule("beerware", NAME, "beer beerware", f"beer ?ware {LICENSE_PATTERN}"),
    Rule("beerware", TERMS, "beer", "you can buy me a beer in return"),
    Rule("wtfpl", NAME, "wtfpl", "wtfpl"),
]

_GPL = f"(?:gnu )?general public {LICENSE_PATTERN}"
_LGPL = f"(?:gnu )?(?:lesser|library) (?:general public {LICENSE_PATTERN}|gpl)"
_AGPL = f"(?:gnu )?affero (?:general public {LICENSE_PATTERN}|gpl)"
_GFDL = f"(?:gnu )?free documentation {LICENSE_PATTERN}"
_FSF_VERSION_PATTERN = (
    "as published by the free software foundation (?:either )?version"
)


def _build_gnu_version_rules(
    short_name: str, title_pattern: str, versions: tuple[str, ...]
) -> list[Rule]:
    """Build five rules per version of a GNU license, one for each citation format."""
    rules = []
    for version in versions:
        major, minor = version.split(".")
        label = f"{short_name}-{version}"
        version_pattern = (
            f"{major}(?: 0|(?! [1-9] ))" if minor == "0" else f"{major} {minor}"
        )
        short_name_keywords = f"{short_name} {short_name}{major} {short_name}v{major}"
        rules += [
            Rule(
                label,
                NAME,
                f"{_LICENSE_KEYWORDS} gpl",
                f"{title_pattern} (?:{short_name} )?{VERSION_PREFIX_PATTERN}{version_pattern}",
            ),
            Rule(
                label,
                NAME,
                f"{_LICENSE_KEYWORDS} gpl",
                f"version {version_pattern} (?:or later )?of the {title_pattern}",
            ),
            Rule(
                label,
                NAME,
                short_name_keywords,
                f"(?:gnu )?{short_name}(?: {VERSION_PREFIX_PATTERN}|v?){version_pattern}",
            ),
            Rule(
                label,
                NOTICE,
                "foundation",
                f"{title_pattern} {_FSF_VERSION_PATTERN} {version_pattern}",
            ),
            Rule(
                label,
                URL,
                "gnu",
                f"gnu org licenses (?:old licenses )?{short_name.replace('gfdl', 'fdl')} {version_pattern}",
            ),
        ]
    return rules


COPYLEFT_RULES = [
    Rule(
        "gpl",
        NAME,
        "gnu",
        f"gnu (?:general public {LICENSE_PATTERN}|public {LICENSE_PATTERN}|gpl)",
    ),
    Rule("gpl", NAME, "gpl", f"gpl (?:{LICENSE_PATTERN}d?|lizenz)|licen(?:ce|cia) gpl"),
    Rule(
        "gpl",
        NAME,
        "licence licencia",
        "licence publique générale|licencia pública general",
    ),
    Rule("gpl", URL, "gnu", "gnu org (?:licenses|copyleft) gpl"),
    Rule(
        "gpl",
        TERMS,
        "copyleft",
        "is a free copyleft license for software and other kinds of works",
    ),
    *_build_gnu_version_rules("gpl", _GPL, ("1.0", "2.0", "3.0")),
    Rule("lgpl", NAME, "lesser library", _LGPL),
    Rule("lgpl", NAME, "lgpl", "(?:gnu )?lgpl"),
    Rule("lgpl", URL, "gnu", "gnu org (?:licenses|copyleft) (?:lgpl|lesser)"),
    *_build_gnu_version_rules("lgpl", _LGPL, ("2.0", "2.1", "3.0")),
    Rule("agpl", NAME, "affero", _AGPL),
    Rule("agpl", NAME, "agpl", "(?:gnu )?agpl"),
    *_build_gnu_version_rules("agpl", _AGPL, ("3.0",)),
    Rule("gfdl", NAME, "documentation", _GFDL),
    Rule("gfdl", NAME, "gfdl fdl", "gfdl|gnu fdl"),
    Rule(
        "gfdl",
        NOTICE,
        "invariant",
        "with no invariant sections ... no back cover texts",
    ),
    *_build_gnu_version_rules("gfdl", _GFDL, ("1.1", "1.2", "1.3")),
    Rule("classpath-exception", NAME, "classpath", "classpath exception"),
    Rule("gcc-exception", NAME, "gcc", "gcc runtime library exception"),
    Rule("llvm-exception", NAME, "llvm", "llvm exceptions?"),
    Rule(
        "font-exception",
        TERMS,
        "font",
        "as a special exception if you create a document which uses this font",
    ),
    Rule("mpl", NAME, "mozilla", f"mozilla public {LICENSE_PATTERN}"),
    Rule(
        "mpl-1.1",
        NAME,
        "mozilla mpl",
        f"(?:mozilla public {LICENSE_PATTERN}|mpl) {VERSION_PREFIX_PATTERN}1 1",
    ),
    Rule(
        "mpl-2.0",
        NAME,
        "mozilla mpl",
        f"(?:mozilla public {LICENSE_PATTERN}|mpl) {VERSION_PREFIX_PATTERN}2 0",
    ),
    Rule("mpl-2.0", URL, "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    Rule(
        "mpl-2.0",
        NOTICE,
        "mpl",
        "if a copy of the mpl was not distributed with this file",
    ),
    Rule("npl", NAME, "netscape", f"netscape public {LICENSE_PATTERN}"),
    Rule("epl", NAME, "eclipse", f"eclipse public {LICENSE_PATTERN}"),
    Rule(
        "epl-1.0",
        NAME,
        "eclipse epl",
        f"(?:eclipse public {LICENSE_PATTERN}|epl) {VERSION_PREFIX_PATTERN}1 0",
    ),
    Rule("epl-1.0", URL, "eclipse", "eclipse org legal epl v10"),
    Rule(
        "epl-2.0",
        NAME,
        "eclipse epl",
        f"(?:eclipse public {LICENSE_PATTERN}|epl) {VERSION_PREFIX_PATTERN}2 0",
    ),
    Rule("epl-2.0", URL, "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    Rule("edl-1.0", NAME, "eclipse", f"eclipse distribution {LICENSE_PATTERN}"),
    Rule("cpl-1.0", NAME, _LICENSE_KEYWORDS, f"common public {LICENSE_PATTERN}"),
    Rule(
        "cpal-1.0", NAME, "attribution", f"common public attribution {LICENSE_PATTERN}"
    ),
    Rule("ipl-1.0", NAME, "ibm", f"ibm public {LICENSE_PATTERN}"),
    Rule(
        "cddl",
        NAME,
        f"{_LICENSE_KEYWORDS} cddl",
        f"common development and distribution {LICENSE_PATTERN}|cddl {LICENSE_PATTERN}",
    ),
    Rule("cddl-1.0", NAME, "cddl", f"cddl {VERSION_PREFIX_PATTERN}1 0"),
    Rule("cddl-1.1", NAME, "cddl", f"cddl {VERSION_PREFIX_PATTERN}1 1"),
    Rule(
        "eupl",
        NAME,
        f"{_LICENSE_KEYWORDS} eupl",
        f"european union public {LICENSE_PATTERN}|eupl",
    ),
    Rule("eupl-1.1", NAME, "eupl", f"eupl {VERSION_PREFIX_PATTERN}1 1"),
    Rule("eupl-1.2", NAME, "eupl", f"eupl {VERSION_PREFIX_PATTERN}1 2"),
    Rule("cecill", NAME, "cecill", "cecill"),
    Rule("cecill-b", NAME, "cecill", "cecill b"),
    Rule("cecill-c", NAME, "cecill", "cecill c"),
    Rule("osl", NAME, _LICENSE_KEYWORDS, f"open software {LICENSE_PATTERN}"),
    Rule("ms-rl", NAME, "reciprocal", f"microsoft reciprocal {LICENSE_PATTERN}"),
    Rule("rpl", NAME, "reciprocal", f"reciprocal public {LICENSE_PATTERN}"),
    Rule("apsl", NAME, "apple", f"apple public source {LICENSE_PATTERN}"),
    Rule("qpl-1.0", NAME, _LICENSE_KEYWORDS, f"q public {LICENSE_PATTERN}"),
    Rule("spl-1.0", NAME, _LICENSE_KEYWORDS, f"sun public {LICENSE_PATTERN}"),
    Rule(
        "sissl",
        NAME,
        _LICENSE_KEYWORDS,
        f"sun industry standards source {LICENSE_PATTERN}",
    ),
    Rule("erlpl-1.1", NAME, "erlang", f"erlang public {LICENSE_PATTERN}"),
    Rule("lppl", NAME, "latex lppl", f"latex project public {LICENSE_PATTERN}|lppl"),
    Rule("sleepycat", NAME, "sleepycat", f"sleepycat (?:public )?{LICENSE_PATTERN}"),
    Rule("nasa-1.3", NAME, "nasa", "nasa open source agreement"),
    Rule("cal-1.0", NAME, "autonomy", f"cryptographic autonomy {LICENSE_PATTERN}"),
    Rule("cern-ohl", NAME, "cern", f"cern (?:ohl|open hardware {LICENSE_PATTERN})"),
    Rule("tapr-ohl", NAME, "tapr", f"tapr open hardware {LICENSE_PATTERN}"),
    Rule("solderpad", NAME, "solderpad", f"solderpad hardware {LICENSE_PATTERN}"),
    Rule("ofl", NAME, "font ofl", f"(?:sil )?open font {LICENSE_PATTERN}|sil ofl"),
    Rule("ofl", URL, "ofl openfontlicense", "scripts sil org ofl|openfontlicense org"),
    Rule("ipa", NAME, "ipa", f"ipa font {LICENSE_PATTERN}"),
    Rule("ubuntu-font", NAME, "ubuntu", f"ubuntu font {LICENSE_PATTERN}"),
]

# Map each Creative Commons condition code to its names in English, German, French and Spanish.
_CC_CONDITIONS = {
    "by": "attribution|namensnennung|paternité|atribución|reconocimiento",
    "nc": "non ?commercial|nicht ?kommerziell|pas d[ ’]utilisation commerciale|no ?comercial",
    "nd": "no ?deriv(?:s|atives|ative works)|keine bearbeitung(?:en)?|pas de modification|sin ?derivadas",
    "sa": "share ?alike|weitergabe unter gleichen bedingungen|partage dans les mêmes conditions|compartir ?igual",
}


def _build_creative_commons_rules(code: str) -> list[Rule]:
    """Build rules that match a Creative Commons license by code, full name or URL."""
    label = f"cc {code}".replace(" ", "-")
    name_pattern = " ".join(
        f"(?:{_CC_CONDITIONS[condition]})" for condition in code.split()
    )
    return [
        Rule(label, NAME, "cc commons", f"(?:cc|creative commons) {code}"),
        Rule(
            label,
            NAME,
            "commons",
            f"creative commons (?:{LICENSE_PATTERN} |lizenz )?{name_pattern}",
        ),
        Rule(label, NOTICE, "cc", f"{LICENSED_UNDER_PATTERN}cc {code}"),
        Rule(label, URL, "creativecommons", f"creativecommons org licenses {code}"),
    ]


CONTENT_RULES = [
    Rule("cc", HINT, "commons", "creative commons"),
    *(
        rule
        for code in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
        for rule in _build_creative_commons_rules(code)
    ),
    Rule(
        "cc0-1.0",
        NAME,
        "cc0 commons",
        "(?:creative commons )?cc0|creative commons zero",
    ),
    Rule("cc0-1.0", URL, "creativecommons", "creativecommons org publicdomain zero"),
    Rule(
        "cc0-1.0",
        NOTICE,
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    Rule(
        "public-domain",
        NOTICE,
        "domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
    Rule(
        "public-domain",
        NOTICE,
        "domain",
        "this (?:work|file|code|software|text|image) is in the public domain",
    ),
    Rule(
        "public-domain", URL, "creativecommons", "creativecommons org publicdomain mark"
    ),
    Rule(
        "public-domain",
        NOTICE,
        "disclaims",
        "the author disclaims copyright to this source code",
    ),
    Rule("public-domain", HINT, "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    Rule("unlicense", NAME, "unlicense", "the unlicense|unlicense org"),
    Rule(
        "unlicense",
        TERMS,
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    Rule(
        "odbl-1.0",
        NAME,
        f"{_LICENSE_KEYWORDS} odbl",
        f"open database {LICENSE_PATTERN}|odbl",
    ),
    Rule(
        "odc-by-1.0",
        NAME,
        "commons odc",
        f"open data commons attribution {LICENSE_PATTERN}|odc by",
    ),
    Rule(
        "pddl-1.0",
        NAME,
        "dedication",
        f"public domain dedication (?:and )?{LICENSE_PATTERN}",
    ),
    Rule(
        "cdla-permissive",
        NAME,
        "permissive",
        f"(?:cdla|community data {LICENSE_PATTERN} agreement) permissive",
    ),
    Rule(
        "cdla-sharing",
        NAME,
        f"{_LICENSE_KEYWORDS} cdla",
        f"(?:cdla|community data {LICENSE_PATTERN} agreement) sharing",
    ),
    Rule("ogl", NAME, _LICENSE_KEYWORDS, f"open government {LICENSE_PATTERN}"),
    Rule(
        "ogl-canada",
        NAME,
        _LICENSE_KEYWORDS,
        f"open government {LICENSE_PATTERN} canada",
    ),
    Rule("etalab", NAME, "ouverte", "licence ouverte"),
    Rule("dl-de", NAME, "datenlizenz", "datenlizenz deutschland"),
    Rule(
        "nlod",
        NAME,
        "norwegian",
        f"norwegian {LICENSE_PATTERN} for open government data",
    ),
    Rule(
        "fal", NAME, _LICENSE_KEYWORDS, f"free art {LICENSE_PATTERN}|licence art libre"
    ),
    Rule("opl", NAME, _LICENSE_KEYWORDS, f"open publication {LICENSE_PATTERN}"),
    Rule("open-game", NAME, _LICENSE_KEYWORDS, f"open gam(?:e|ing) {LICENSE_PATTERN}"),
    Rule(
        "gutenberg", NAME, "gutenberg", f"project gutenberg (?:tm )?{LICENSE_PATTERN}"
    ),
]

RESTRICTED_RULES = [
    Rule("busl-1.1", NAME, _LICENSE_KEYWORDS, f"business source {LICENSE_PATTERN}"),
    Rule(
        "sspl-1.0",
        NAME,
        f"{_LICENSE_KEYWORDS} sspl",
        f"server side public {LICENSE_PATTERN}|sspl",
    ),
    Rule("elastic", NAME, "elastic", f"elastic {LICENSE_PATTERN}"),
    Rule("fsl", NAME, _LICENSE_KEYWORDS, f"functional source {LICENSE_PATTERN}"),
    Rule("commons-clause", NAME, "commons", "commons clause"),
    Rule("polyform-noncommercial", NAME, "polyform", "polyform non ?commercial"),
    Rule("polyform-shield", NAME, "polyform", "polyform shield"),
    Rule("polyform-small-business", NAME, "polyform", "polyform small business"),
    Rule("prosperity", NAME, "prosperity", f"prosperity public {LICENSE_PATTERN}"),
    Rule("hippocratic", NAME, "hippocratic", f"hippocratic {LICENSE_PATTERN}"),
    Rule("cpol", NAME, _LICENSE_KEYWORDS, f"code project open {LICENSE_PATTERN}"),
    Rule("aladdin", NAME, "aladdin", f"aladdin free public {LICENSE_PATTERN}"),
    Rule(
        "openrail", NAME, "openrail rail", f"openrail|open rail (?:m|{LICENSE_PATTERN})"
    ),
    Rule(
        "non-commercial",
        HINT,
        "commercial noncommercial",
        "for (?:personal )?non ?commercial (?:use|purposes) only",
    ),
    Rule(
        "non-commercial",
        HINT,
        "commercial",
        "commercial use is (?:strictly )?(?:prohibited|not permitted)",
    ),
    Rule(
        "research-only",
        HINT,
        "purposes",
        "for (?:academic|research|educational) purposes only",
    ),
    Rule("proprietary", HINT, "reserved", "all rights reserved"),
    Rule("proprietary", HINT, "vorbehalten", "alle rechte vorbehalten"),
    Rule("proprietary", HINT, "réservés", "tous droits réservés"),
    Rule("proprietary", HINT, "reservados", "todos l?os d[ei]re[ci][ht]os reservados"),
    Rule("proprietary", HINT, "riservati", "tutti i diritti (?:sono )?riservati"),
    Rule("proprietary", HINT, "voorbehouden", "alle rechten voorbehouden"),
    Rule(
        "proprietary",
        NOTICE,
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    Rule(
        "proprietary",
        NOTICE,
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction|distribution) ... prohibited",
    ),
    Rule("proprietary", NOTICE, "reproduced", "no part of this ... may be reproduced"),
    Rule(
        "proprietary",
        NOTICE,
        _GRANT_KEYWORDS,
        "may not be (?:copied|reproduced|republished) ... written permission",
    ),
    Rule(
        "proprietary",
        NOTICE,
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    Rule(
        "proprietary", NAME, _LICENSE_KEYWORDS, f"end user {LICENSE_PATTERN} agreement"
    ),
]

_TEXT_RULES = [
    *PHRASE_RULES,
    *PERMISSIVE_RULES,
    *COPYLEFT_RULES,
    *CONTENT_RULES,
    *RESTRICTED_RULES,
]

SPDX_TAG_RULES = [
    Rule(
        label,
        TAG,
        "spdx",
        "spdx license identifier " + label.replace("-", " ").replace(".", " "),
    )
    for label in dict.fromkeys(rule.label for rule in _TEXT_RULES)
]

RULES = [*_TEXT_RULES, *SPDX_TAG_RULES]
