"""License detection rules, ordered from highest to lowest priority.

Each line has a label, a keyword that every match contains, and a pattern. Patterns match lowercase words
separated by single spaces, so "GPL-2.0" is normalized to "gpl 2 0". In a pattern, "license" also matches "licence",
and ``{v}`` expands to an optional "version", "ver" or "v". Labels follow SPDX identifiers where available.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A whole-word regular expression, evaluated only on texts that contain the word ``keyword``."""

    label: str
    keyword: str
    pattern: str
    confidence: float


# Statements that a license does not apply. These matches span the license name, which suppresses its own match.
_NEGATION_RULES = r"""
disclaimed  mit       (?:not|no longer) (?:licensed|released|distributed|available) under (?:the )?mit(?: license)?
disclaimed  apache    (?:not|no longer) (?:licensed|released|available) under (?:the )?apache(?: license)?(?: {v}2 0)?
disclaimed  gpl       (?:not|no longer) (?:licensed|released|available) under (?:the )?(?:gnu )?gpl(?: {v}[23])?
disclaimed  general   (?:not|no longer) (?:licensed|released) under the (?:gnu )?general public license(?: {v}[23])?
disclaimed  bsd       (?:not|no longer) (?:licensed|released|distributed|available) under (?:the |a )?bsd(?: license)?
disclaimed  commons   (?:not|no longer) (?:licensed|released|available) under (?:a )?creative commons(?: license)?
disclaimed  domain    (?:not|no longer) in the public domain
"""

# Clauses from the license texts and their standard notices.
_CLAUSE_RULES = r"""
mit            hereby         permission is hereby granted free of charge to any person obtaining a copy
mit            substantial    this permission notice shall be included in all copies or substantial portions
bsl-1.0        hereby         permission is hereby granted free of charge to any person or organization obtaining
isc            hereby         for any purpose with or without fee is hereby granted provided that the above copyright
0bsd           hereby         for any purpose with or without fee is hereby granted the software is provided
hpnd           hereby         its documentation for any purpose and without fee is hereby granted
postgresql     hereby         for any purpose without fee and without a written agreement is hereby granted
x11            consortium     the name of the x consortium shall not be used in advertising
bsd            redistribution redistribution and use in source and binary forms(?: with or without modification)?
bsd-3-clause   endorse        be used to endorse or promote products derived from this software
bsd-4-clause   advertising    all advertising materials mentioning features or use of this software
zlib           misrepresented the origin of this software must not be misrepresented
zlib           plainly        altered source versions must be plainly marked as such
apache-2.0     compliance     you may not use this file except in compliance with the license you may obtain a copy
apache-2.0     asf            licensed to the apache software foundation asf under one or more contributor
gpl-2.0        foundation     gnu general public license as published by the free software foundation (?:either )?{v}2
gpl-3.0        foundation     gnu general public license as published by the free software foundation (?:either )?{v}3
lgpl-2.1       lesser         lesser general public license as published by the free software foundation either {v}2 1
lgpl-3.0       lesser         lesser general public license as published by the free software foundation either {v}3
agpl-3.0       affero         affero general public license as published by the free software foundation either {v}3
gfdl           invariant      with no invariant sections no front cover texts and no back cover texts
mpl-2.0        mpl            if a copy of the mpl was not distributed with this file
unlicense      unencumbered   this is free and unencumbered software released into the public domain
cc0-1.0        waived         has waived all copyright and related or neighbou?ring rights
json           evil           the software shall be used for good not evil
beerware       beer           you can buy me a beer in return
fsfap          royalty        are permitted in any medium without royalty provided the copyright notice
fsful          unlimited      free software foundation gives unlimited permission to copy distribute and modify
blessing       blessing       in place of a legal notice here is a blessing
ofl            font           neither the font software nor any of its individual components
cc-by          unrestricted   permits unrestricted use distribution and reproduction in any medium
cc-by-nc       reproduction   permits (?:unrestricted |any )?non ?commercial use distribution and reproduction
"""

# URLs at which licenses are published.
_URL_RULES = r"""
apache-2.0     apache           apache org licenses license 2 0
apache-1.1     apache           apache org licenses license 1 1
mit            opensource       opensource org licenses? mit(?: license)?
mit            mit              mit license org
bsd-2-clause   opensource       opensource org licenses? bsd 2 clause
bsd-3-clause   opensource       opensource org licenses? bsd 3 clause
isc            opensource       opensource org licenses? isc
gpl-2.0        gnu              gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0        gnu              gnu org licenses gpl 3 0
lgpl-2.1       gnu              gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0       gnu              gnu org licenses lgpl 3 0
agpl-3.0       gnu              gnu org licenses agpl(?: 3 0)?
gfdl           gnu              gnu org (?:licenses|copyleft) fdl
mpl-2.0        mozilla          mozilla org (?:en us )?mpl 2 0
epl-1.0        eclipse          eclipse org legal epl v10
epl-2.0        eclipse          eclipse org legal epl (?:2 0|v20)
bsl-1.0        boost            boost org license 1 0 txt
unlicense      unlicense        unlicense org
ofl            sil              scripts sil org ofl
odbl-1.0       opendatacommons  opendatacommons org licenses odbl
odc-by-1.0     opendatacommons  opendatacommons org licenses by
pddl-1.0       opendatacommons  opendatacommons org licenses pddl
cc-by-nc-nd    creativecommons  creativecommons org licenses by nc nd
cc-by-nc-sa    creativecommons  creativecommons org licenses by nc sa
cc-by-nc       creativecommons  creativecommons org licenses by nc
cc-by-nd       creativecommons  creativecommons org licenses by nd
cc-by-sa       creativecommons  creativecommons org licenses by sa
cc-by          creativecommons  creativecommons org licenses by
cc0-1.0        creativecommons  creativecommons org publicdomain zero
public-domain  creativecommons  creativecommons org publicdomain mark
"""

# License names that specify a version or variant.
_EXACT_NAME_RULES = r"""
apache-2.0     apache       apache (?:software )?(?:license )?{v}2(?: 0)?(?: license)?
apache-1.1     apache       apache (?:software )?license {v}1 1
agpl-3.0       affero       (?:gnu )?affero (?:general public license|gpl) {v}3(?: 0)?
agpl-3.0       agpl         (?:gnu )?agpl {v}3(?: 0)?
agpl-3.0       agplv3       (?:gnu )?agplv3
lgpl-2.1       lesser       (?:gnu )?lesser (?:general public license|gpl) {v}2 1
lgpl-3.0       lesser       (?:gnu )?lesser (?:general public license|gpl) {v}3(?: 0)?
lgpl-2.0       library      (?:gnu )?library general public license {v}2(?: 0)?
lgpl-2.1       lgpl         (?:gnu )?lgpl {v}2 1
lgpl-2.0       lgpl         (?:gnu )?lgpl {v}2(?: 0)?
lgpl-3.0       lgpl         (?:gnu )?lgpl {v}3(?: 0)?
lgpl-2.1       lgplv2       (?:gnu )?lgplv2 1
lgpl-2.0       lgplv2       (?:gnu )?lgplv2
lgpl-3.0       lgplv3       (?:gnu )?lgplv3
gpl-1.0        general      (?:gnu )?general public license (?:gpl )?{v}1(?: 0)?
gpl-2.0        general      (?:gnu )?general public license (?:gpl )?{v}2(?: 0)?
gpl-3.0        general      (?:gnu )?general public license (?:gpl )?{v}3(?: 0)?
gpl-2.0        gnu          version 2 of the gnu (?:general public license|gpl)
gpl-3.0        gnu          version 3 of the gnu (?:general public license|gpl)
gpl-2.0        gpl          (?:gnu )?gpl {v}2(?: 0)?
gpl-3.0        gpl          (?:gnu )?gpl {v}3(?: 0)?
gpl-2.0        gplv2        (?:gnu )?gplv2
gpl-3.0        gplv3        (?:gnu )?gplv3
gfdl-1.2       gnu          gnu free documentation license {v}1 2
gfdl-1.3       gnu          gnu free documentation license {v}1 3
mpl-1.1        mozilla      mozilla public license {v}1 1
mpl-2.0        mozilla      mozilla public license {v}2(?: 0)?
mpl-1.1        mpl          mpl {v}1 1
mpl-2.0        mpl          mpl {v}2(?: 0)?
epl-1.0        eclipse      eclipse public license {v}1(?: 0)?
epl-2.0        eclipse      eclipse public license {v}2(?: 0)?
epl-1.0        epl          epl {v}1 0
epl-2.0        epl          epl {v}2 0
eupl-1.1       eupl         eupl {v}1 1
eupl-1.2       eupl         eupl {v}1 2
cddl-1.0       cddl         cddl {v}1 0
cddl-1.1       cddl         cddl {v}1 1
bsd-2-clause   bsd          (?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: license)?
bsd-3-clause   bsd          (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: license)?
bsd-3-clause   bsd          (?:new|modified|revised) bsd license
bsd-4-clause   bsd          (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: license)?
bsd-2-clause   freebsd      freebsd license
0bsd           bsd          (?:bsd zero clause|zero clause bsd)(?: license)?
0bsd           0bsd         0bsd
mit-0          mit          (?:spdx license identifier mit 0|mit no attribution)(?: license)?
mit            spdx         spdx license identifier mit
isc            spdx         spdx license identifier isc
zlib           spdx         spdx license identifier zlib
unlicense      spdx         spdx license identifier unlicense
bsl-1.0        bsl          bsl 1 0
busl-1.1       busl         busl 1 1
artistic-1.0   artistic     artistic (?:license )?{v}1 0
artistic-2.0   artistic     artistic (?:license )?{v}2 0
afl-3.0        academic     academic free license (?:afl )?{v}3 0
osl-3.0        osl          osl {v}3 0
ofl-1.1        font         (?:sil )?open font license {v}1 1
ofl-1.1        ofl          ofl {v}1 1
lppl-1.3       latex        latex project public license (?:either )?{v}1 3c?
ecl-2.0        educational  educational community license {v}2 0
elastic-2.0    elastic      elastic license {v}2(?: 0)?
zpl-2.1        zope         zope public license (?:zpl )?{v}2 1
mulanpsl-2.0   mulan        mulan (?:psl|permissive software license) {v}2
cecill-b       cecill       cecill b(?: license)?
cecill-c       cecill       cecill c(?: license)?
cc-by-nc-nd    cc           cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa    cc           cc by nc sa(?: [1-4] [05])?
cc-by-nc       cc           cc by nc(?: [1-4] [05])?
cc-by-nd       cc           cc by nd(?: [1-4] [05])?
cc-by-sa       cc           cc by sa(?: [1-4] [05])?
cc-by          cc           cc by(?: [1-4] [05]| license)
cc-by-nc-nd    attribution  (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc-sa    attribution  (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc       attribution  (?:creative commons )?attribution non ?commercial
cc-by-nd       attribution  (?:creative commons )?attribution no ?deriv(?:s|atives|ative works)
cc-by-sa       attribution  (?:creative commons )?attribution share ?alike
cc-by          attribution  creative commons attribution
cc0-1.0        cc0          cc0(?: 1 0)?(?: universal)?
cc0-1.0        commons      creative commons zero
cc-by-nc       namensnennung   (?:creative commons )?namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)
cc-by-nd       namensnennung   (?:creative commons )?namensnennung keine bearbeitung(?:en)?
cc-by-sa       namensnennung   (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by          namensnennung   creative commons namensnennung
cc-by-nc       commerciale     (?:creative commons )?(?:attribution|paternité) pas d[ ’]utilisation commerciale
cc-by-nd       modification    (?:creative commons )?(?:attribution|paternité) pas de modification
cc-by-sa       mêmes           (?:creative commons )?(?:attribution|paternité) partage dans les mêmes conditions
cc-by-nc       atribución      (?:creative commons )?atribución no ?comercial
cc-by-sa       atribución      (?:creative commons )?atribución compartir ?igual
cc-by-nc       reconocimiento  (?:creative commons )?reconocimiento no ?comercial
cc-by-sa       reconocimiento  (?:creative commons )?reconocimiento compartir ?igual
classpath-exception  classpath  classpath exception
llvm-exception       llvm       with llvm exceptions?
gcc-exception        gcc        gcc runtime library exception
"""

# Names of licenses and license families.
_NAME_RULES = r"""
mit            mit            mit (?:x11 |expat |style )?licensed?
mit            mit            (?:licensed|released|distributed|available) under (?:the )?mit(?: license)?
mit            expat          expat license
apache         apache         apache (?:software )?licensed?
agpl           affero         (?:gnu )?affero (?:general public license|gpl)
agpl           agpl           (?:gnu )?agpl
lgpl           lesser         (?:gnu )?lesser (?:general public license|gpl)
lgpl           library        (?:gnu )?library general public license
lgpl           lgpl           (?:gnu )?lgpl
gpl            general        (?:gnu )?general public license
gpl            gpl            gnu gpl|gpl licensed?
gpl            gnu            gnu public license
gpl            générale       license publique générale(?: gnu)?
gpl            pública        licencia pública general(?: de)?(?: gnu)?
gfdl           gnu            gnu free documentation license
gfdl           gfdl           gfdl
bsd            bsd            bsd (?:style |like )?licensed?
isc            isc            isc licensed?
zlib           zlib           zlib (?:libpng )?license
libpng         libpng         libpng license
x11            x11            x11 license
ncsa           ncsa           ncsa open source license
mpl            mozilla        mozilla public license
npl            netscape       netscape public license
epl            eclipse        eclipse public license
bsd-3-clause   eclipse        eclipse distribution license
eupl           european       european union public license
cddl           distribution   common development and distribution license
cpl-1.0        common         common public license
cpal-1.0       attribution    common public attribution license
ipl-1.0        ibm            ibm public license
apsl           apple          apple public source license
ms-pl          microsoft      microsoft public license
ms-rl          microsoft      microsoft reciprocal license
rpl            reciprocal     reciprocal public license
upl-1.0        permissive     universal permissive license
bsl-1.0        boost          boost software license
artistic       artistic       (?:perl )?artistic license (?:or|and) (?:the )?(?:gnu )?gpl|perl artistic license
artistic       perl           under the same terms as perl(?: 5)? itself
psf-2.0        python         python software foundation license
php            php            php license
ruby           ruby           ruby(?: s)? license
vim            vim            vim license
openssl        openssl        openssl license
oldap          openldap       openldap public license
postgresql     postgresql     postgresql license
sleepycat      sleepycat      sleepycat (?:public )?license
unicode        unicode        unicode (?:inc )?license(?: agreement)?
w3c            w3c            w3c (?:software|document) (?:and document )?(?:notice and )?license
afl            academic       academic free license
osl            software       open software license
ofl            font           (?:sil )?open font license
lppl           latex          latex project public license
zpl            zope           zope public license
nasa-1.3       nasa           nasa open source agreement
cecill         cecill         cecill (?:free software )?license|license cecill
blueoak-1.0.0  oak            blue oak model license
wtfpl          wtfpl          wtfpl
unlicense      unlicense      the unlicense
beerware       beer           beer ware license
hippocratic    hippocratic    hippocratic license
sspl-1.0       server         server side public license
busl-1.1       business       business source license
fsl            functional     functional source license
polyform       polyform       polyform (?:noncommercial|shield|strict|perimeter|small business|free trial)
commons-clause commons        commons clause(?: license condition)?
odbl-1.0       database       open database license
odbl-1.0       odbl           odbl
odc-by-1.0     commons        open data commons attribution license
pddl-1.0       dedication     public domain dedication and license
cdla           community      community data license agreement
ogl            government     open government license
etalab         ouverte        license ouverte
dl-de          datenlizenz    datenlizenz deutschland
lal            libre          license art libre
opl            publication    open publication license
cern-ohl       cern           cern (?:open hardware license|ohl)
openrail       openrail       (?:creativeml |bigscience )?openrail(?: m)?
gutenberg      gutenberg      project gutenberg(?: tm)? license
"""

# Rights reservations and waivers that do not name a license.
_NOTICE_RULES = r"""
all-rights-reserved  reserved      all rights (?:are )?reserved
all-rights-reserved  vorbehalten   alle rechte vorbehalten
all-rights-reserved  réservés      tous (?:les )?droits (?:sont )?réservés
all-rights-reserved  reservados    todos los derechos reservados|reservados todos los derechos
all-rights-reserved  reservados    todos os direitos reservados
all-rights-reserved  riservati     tutti i diritti (?:sono )?riservati
all-rights-reserved  voorbehouden  alle rechten voorbehouden
proprietary    confidential   proprietary and confidential|confidential and proprietary
proprietary    prohibited     unauthori[sz]ed (?:copying|reproduction|distribution) (?:[a-z]+ ){0,8}prohibited
proprietary    reproduced     no part of this (?:[a-z]+ ){1,3}may be reproduced
proprietary    permission     may not be (?:[a-z]+ ){1,8}without (?:the )?(?:prior |express )?written permission
proprietary    rewritten      may not be published broadcast rewritten or redistributed
proprietary    agreement      end user license agreement
non-commercial commercial     for (?:personal (?:and )?)?non commercial (?:use|purposes) only|not for commercial use
non-commercial noncommercial  for (?:personal (?:and )?)?noncommercial (?:use|purposes) only
non-commercial research       for (?:academic )?research (?:use|purposes) only
no-training    train          (?:may|must|shall) not be used to train (?:[a-z]+ ){0,3}(?:models?|systems?)
no-training    mining         (?:all )?rights (?:are )?reserved including (?:those |rights )?for text and data mining
public-domain  domain         (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain  domain         (?:work|file|code|software|image|text) is in the public domain
public-domain  domain         public domain mark
public-domain  restrictions   no known copyright restrictions
public-domain  gemeinfrei     (?:ist|sind) gemeinfrei
"""

# Weak signals of license terms that none of the rules above can identify.
_HINT_RULES = r"""
creative-commons  commons     creative commons(?: license)?
creative-commons  reserved    some rights reserved
other-license     license     see (?:the )?(?:accompanying )?(?:file license|license (?:txt |md )?file)
other-license     copying     see (?:the )?(?:accompanying )?(?:file copying|copying file)
other-license     dual        dual licensed
copyright         copyright   copyright (?:c |© ?)?(?:19|20)[0-9]{2}
copyright         ©           © (?:19|20)[0-9]{2}
"""


def _parse_rules(table: str, confidence: float) -> tuple[Rule, ...]:
    rules = []
    for line in table.strip().splitlines():
        label, keyword, pattern = line.split(maxsplit=2)
        if "license" not in keyword:
            pattern = pattern.replace("license", "licen[sc]e")
        rules.append(
            Rule(
                label,
                keyword,
                pattern.replace("{v}", "(?:version |ver |v ?)?"),
                confidence,
            )
        )
    return tuple(rules)


LICENSE_RULES = (
    *_parse_rules(_NEGATION_RULES, 0.1),
    *_parse_rules(_CLAUSE_RULES, 1.0),
    *_parse_rules(_URL_RULES, 0.95),
    *_parse_rules(_EXACT_NAME_RULES, 0.9),
    *_parse_rules(_NAME_RULES, 0.75),
    *_parse_rules(_NOTICE_RULES, 0.6),
    *_parse_rules(_HINT_RULES, 0.3),
)
