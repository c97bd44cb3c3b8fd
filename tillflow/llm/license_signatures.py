"""Regex signatures for detecting license names, URLs and boilerplate.

Patterns match whole words in normalized text: lowercased, split on ASCII punctuation and joined
with single spaces, so "GPL-2.0" becomes `gpl 2 0`. Each table entry below has a label, the keywords
required for a match, and a pattern, separated by two or more spaces. Long entries continue on an
indented line.
"""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Signature:
    """A pattern for one license. An unlabeled signature only suppresses overlapping matches.

    It only runs on texts that contain all of the space-separated `keywords`; `a|b` accepts either.
    """

    label: str | None
    keywords: str
    pattern: str
    priority: int = 0
    confidence: float = 0.5

    def keyword_choices(self) -> list[list[str]]:
        return [choice.split("|") for choice in self.keywords.split()]


# Macros expanded in the patterns: both spellings of "license", and an optional version prefix.
_PATTERN_MACROS = {"LICENSE": "licen[cs]e", "VERSION": "(version |ver |v ?)?"}

_NEGATIONS = r"""
-  not|longer under
       (not|no longer) (licensed|released|distributed|available) under (the |an? )?\w+
-  not covered        not covered by (the |an? )?\w+
-  incompatible       incompatible with (the )?\w+
-  not compatible     not compatible with (the )?\w+
-  not public domain  not (in |part of )?(the )?public domain
"""

_SPDX_TAGS = r"""
0bsd          spdx 0bsd        0bsd
afl           spdx afl         afl \d \d
agpl-3        spdx agpl        agpl 3 0( only| or later)?
apache-1      spdx apache      apache 1 [01]
apache-2      spdx apache      apache 2 0
artistic      spdx artistic    artistic [12] 0
boost         spdx bsl         bsl 1 0
bsd-2-clause  spdx bsd         bsd 2 clause
bsd-3-clause  spdx bsd         bsd 3 clause
bsd-4-clause  spdx bsd         bsd 4 clause
busl          spdx busl        busl 1 1
cc-by         spdx cc          cc by \d \d
cc-by-nc      spdx cc nc       cc by nc \d \d
cc-by-nc-nd   spdx cc nc nd    cc by nc nd \d \d
cc-by-nc-sa   spdx cc nc sa    cc by nc sa \d \d
cc-by-nd      spdx cc nd       cc by nd \d \d
cc-by-sa      spdx cc sa       cc by sa \d \d
cc0           spdx cc0         cc0 1 0
cddl          spdx cddl        cddl 1 [01]
cecill        spdx cecill      cecill (\d \d|b|c)
epl-1         spdx epl         epl 1 0
epl-2         spdx epl         epl 2 0
eupl          spdx eupl        eupl 1 [012]
gfdl          spdx gfdl        gfdl 1 [123]( only| or later)?
gpl-1         spdx gpl         gpl 1 0( only| or later)?
gpl-2         spdx gpl         gpl 2 0( only| or later)?
gpl-3         spdx gpl         gpl 3 0( only| or later)?
isc           spdx isc         isc
lgpl-2        spdx lgpl        lgpl 2 [01]( only| or later)?
lgpl-3        spdx lgpl        lgpl 3 0( only| or later)?
mit           spdx mit         mit
mit-0         spdx mit 0       mit 0
mpl-1         spdx mpl         mpl 1 [01]
mpl-2         spdx mpl         mpl 2 0
ms-pl         spdx ms pl       ms pl
ncsa          spdx ncsa        ncsa
odbl          spdx odbl        odbl 1 0
ofl           spdx ofl         ofl 1 [01]
osl           spdx osl         osl \d \d
postgresql    spdx postgresql  postgresql
python        spdx python|psf  (python|psf) 2 0
sspl          spdx sspl        sspl 1 0
unlicense     spdx unlicense   unlicense
upl           spdx upl         upl 1 0
wtfpl         spdx wtfpl       wtfpl
zlib          spdx zlib        zlib
"""

_LICENSE_URLS = r"""
agpl-3         gnu org agpl           gnu org licenses agpl( 3 0)?
apache-1       apache org             apache org licenses license 1 [01]
apache-2       apache org             apache org licenses license 2 0
apache-2       opensource apache      opensource org licenses? apache 2 0
artistic       perlfoundation         perlfoundation org artistic license
boost          boost org              boost org license 1 0
bsd-2-clause   opensource bsd         opensource org licenses? bsd 2 clause
bsd-3-clause   opensource bsd         opensource org licenses? bsd 3 clause
cc-by          creativecommons        creativecommons org licenses by
cc-by-nc       creativecommons nc     creativecommons org licenses by nc
cc-by-nc-nd    creativecommons nc nd  creativecommons org licenses by (nc nd|nd nc)
cc-by-nc-sa    creativecommons nc sa  creativecommons org licenses by nc sa
cc-by-nd       creativecommons nd     creativecommons org licenses by nd
cc-by-sa       creativecommons sa     creativecommons org licenses by sa
cc0            creativecommons zero   creativecommons org publicdomain zero
cecill         cecill info            cecill info licences
epl-1          eclipse org epl        eclipse org legal epl v10
epl-2          eclipse org epl        eclipse org legal epl (2 0|v20)
gfdl           gnu org fdl            gnu org (licenses|copyleft) fdl
gpl-2          gnu org gpl            gnu org licenses (old licenses )?gpl 2 0
gpl-3          gnu org gpl            gnu org licenses gpl 3 0
isc            opensource isc         opensource org licenses? isc
lgpl-2         gnu org lgpl           gnu org licenses (old licenses )?lgpl 2 [01]
lgpl-3         gnu org lgpl           gnu org licenses lgpl 3 0
lppl           latex org lppl         latex project org lppl
mit            opensource mit         opensource org licenses? mit
mit            mit license org        mit license org
mpl-1          mozilla org mpl        mozilla org (\w+ \w+ )?mpl 1 [01]
mpl-2          mozilla org mpl        mozilla org (\w+ \w+ )?mpl 2 0
odbl           opendatacommons odbl   opendatacommons org licenses odbl
odc-by         opendatacommons        opendatacommons org licenses by
ofl            sil org ofl            scripts sil org ofl
ogl            nationalarchives       nationalarchives gov uk doc open government licence
pddl           opendatacommons pddl   opendatacommons org licenses pddl
public-domain  creativecommons mark   creativecommons org publicdomain mark
unlicense      unlicense org          unlicense org
wtfpl          wtfpl net              wtfpl net
"""

_LICENSE_PHRASES = r"""
agpl-3          remote network interaction
                    remote network interaction use with the gnu general public license
apache-2        except compliance
                    you may not use this file except in compliance with the license
apache-2        asf contributor
                    licensed to the apache software foundation asf under one or more contributor
artistic        semblance artistic          maintains some semblance of artistic control
beerware        beer return                 you can buy me a beer in return
boost           organization obtaining
                    free of charge to any person or organization obtaining a copy
bsd             redistribution binary       redistribution and use in source and binary forms
bsd-3-clause    endorse promote
                    (may|may not|shall not) be used to endorse or promote products derived
bsd-4-clause    advertising mentioning
                    all advertising materials mentioning features or use of this software
busl            change date additional      additional use grant( \w+){0,40} change date
cc0             waived neighboring|neighbouring
                    waived all copyright and related or neighbou?ring rights
epl             accompanying eclipse
                    accompanying program is provided under the terms of this eclipse
fsf-permissive  copying royalty
                    copying and distribution of this file( \w+){1,12} without royalty
gfdl            invariant sections          with no invariant sections no front cover texts
isc             purpose fee hereby          for any purpose with or without fee is hereby granted
json            good evil                   software shall be used for good not evil
mit             hereby person obtaining
                    permission is hereby granted free of charge to any person obtaining a copy
mit             substantial portions
                    shall be included in all copies or substantial portions of the software
mpl-2           copy mpl distributed        if a copy of the mpl was not distributed with this file
ms-pl           governs accompanying        this license governs use of the accompanying software
ofl             font software sold
                    neither the font software nor any of its individual components( \w+){1,8} sold
openssl         openssl toolkit
                    developed by the openssl project for use in the openssl toolkit
postgresql      fee written agreement
                    without fee and without a written agreement is hereby granted
proprietary     proprietary confidential
                    (proprietary and confidential|confidential and proprietary)
proprietary     copying strictly prohibited
                    unauthori[sz]ed copying( \w+){0,8} is strictly prohibited
proprietary     part reproduced             no part of this (\w+ ){1,2}may be reproduced
proprietary     reproduced permission
                    may not be reproduced( \w+){0,12} without( \w+){0,4} permission
unlicense       unencumbered
                    free and unencumbered software released into the public domain
zlib            origin misrepresented       the origin of this software must not be misrepresented
"""

_FULL_NAMES = r"""
0bsd            zero clause bsd             (zero clause bsd|bsd zero clause)( LICENSE)?
afl             academic free               academic free LICENSE
agpl-1          affero                      (gnu )?affero general public LICENSE VERSION1
agpl-3          affero                      (gnu )?affero (general public LICENSE|gpl) VERSION3
agpl-3          affero either
                    affero general public LICENSE as published by( \w+){3,5} either version 3
agpl-3          agpl|agpl3|agplv3           (gnu )?agpl(v?| VERSION)3
apache-1        apache                      apache (software )?LICENSE VERSION1 [01]
apache-2        apache                      apache (software )?LICENSE VERSION2( 0)?
apache-2        apache                      apache VERSION2( 0)? LICENSEd?
apache-2        under apache                under (the )?apache VERSION2( 0)?
apsl            apple public source         apple public source LICENSE
artistic        artistic                    (perl artistic LICENSE|artistic LICENSE VERSION[12] 0)
beerware        beerware|ware               beer ?ware LICENSE
blue-oak        blue oak                    blue oak model LICENSE
boost           boost software              boost software LICENSE
bsd-2-clause    bsd clause                  (bsd (2|two) clause|(2|two) clause bsd)( LICENSE)?
bsd-2-clause    simplified|freebsd          (simplified bsd|freebsd) LICENSE
bsd-3-clause    bsd clause                  (bsd (3|three) clause|(3|three) clause bsd)( LICENSE)?
bsd-3-clause    bsd                         (new|modified|revised) bsd LICENSE
bsd-4-clause    bsd clause                  (bsd (4|four) clause|(4|four) clause bsd)( LICENSE)?
bsd-4-clause    bsd original                original bsd LICENSE
busl            business source             business source LICENSE
cc-by           cc by                       cc by [1-4] [05]
cc-by           commons attribution         creative commons attribution
cc-by           commons namensnennung       creative commons namensnennung
cc-by           commons paternité           creative commons paternité
cc-by           commons atribución|reconocimiento
                    creative commons (atribución|reconocimiento)
cc-by-nc        cc nc                       cc by nc( [1-4] [05])?
cc-by-nc        attribution commercial|noncommercial
                    (creative commons )?attribution non ?commercial
cc-by-nc        namensnennung kommerziell   (creative commons )?namensnennung nicht kommerziell
cc-by-nc        utilisation commerciale
                    (creative commons )?(attribution|paternité) pas d utilisation commerciale
cc-by-nc        comercial|nocomercial
                    (creative commons )?(atribución|reconocimiento) no ?comercial
cc-by-nc-nd     cc nc nd                    cc by nc nd( [1-4] [05])?
cc-by-nc-nd     attribution commercial|noncommercial
                    (creative commons )?attribution non ?commercial no ?deriv(s|atives?)
cc-by-nc-sa     cc nc sa                    cc by nc sa( [1-4] [05])?
cc-by-nc-sa     attribution alike|sharealike
                    (creative commons )?attribution non ?commercial share ?alike
cc-by-nd        cc nd                       cc by nd( [1-4] [05])?
cc-by-nd        attribution                 (creative commons )?attribution no ?deriv(s|atives?)
cc-by-sa        cc sa                       cc by sa( [1-4] [05])?
cc-by-sa        attribution alike|sharealike
                    (creative commons )?attribution share ?alike
cc-by-sa        namensnennung weitergabe
                    (creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc0             cc0                         cc0( 1 0)?( universal)?( public domain dedication)?
cc0             commons zero                creative commons zero
cddl            common development          common development and distribution LICENSE
cdla            community data agreement    community data LICENSE agreement
cecill          cecill                      (LICENSE cecill|cecill( [bc])? (free software )?LICENSE)
cern-ohl        cern hardware               cern open hardware LICENSE
commons-clause  commons clause              commons clause LICENSE condition
cpal            common public attribution   common public attribution LICENSE
cpl             common public               common public LICENSE
dl-de           datenlizenz                 datenlizenz deutschland
ecl             educational community       educational community LICENSE
elastic         elastic                     elastic LICENSE VERSION2( 0)?
epl-1           eclipse|epl                 (eclipse public LICENSE|epl) VERSION1 0
epl-2           eclipse|epl                 (eclipse public LICENSE|epl) VERSION2 0
etalab          licence ouverte             licence ouverte (etalab|open licence|VERSION[12] 0)
eupl            european union public       european union public LICENSE
eupl            eupl                        eupl VERSION1 [012]
free-art        art free|libre              (free art LICENSE|licence art libre)
gfdl            free documentation          (gnu )?free documentation LICENSE
gpl-1           general public              (gnu )?general public LICENSE VERSION1
gpl-2           general public              (gnu )?general public LICENSE (gpl )?VERSION2
gpl-2           general public version      version 2 of the gnu general public LICENSE
gpl-2           general public either
                    gnu general public LICENSE as published by( \w+){3,5} either version 2
gpl-2           gpl|gpl2|gplv2              (gnu )?gpl(v?| VERSION)2
gpl-3           general public              (gnu )?general public LICENSE (gpl )?VERSION3
gpl-3           general public version      version 3 of the gnu general public LICENSE
gpl-3           general public either
                    gnu general public LICENSE as published by( \w+){3,5} either version 3
gpl-3           gpl|gpl3|gplv3              (gnu )?gpl(v?| VERSION)3
hippocratic     hippocratic                 hippocratic LICENSE
ipl             ibm public                  ibm public LICENSE
isc             isc                         isc LICENSEd?
lgpl-2          lesser|library general
                    (gnu )?(lesser|library) general public LICENSE (lgpl )?VERSION2
lgpl-2          lesser|library either
                 (lesser|library) general public LICENSE as published by( \w+){3,5} either version 2
lgpl-2          lgpl|lgpl2|lgplv2           (gnu )?lgpl(v?| VERSION)2
lgpl-3          lesser general              (gnu )?lesser general public LICENSE (lgpl )?VERSION3
lgpl-3          lesser either
                    lesser general public LICENSE as published by( \w+){3,5} either version 3
lgpl-3          lgpl|lgpl3|lgplv3           (gnu )?lgpl(v?| VERSION)3
lppl            latex project               latex project public LICENSE
mit             mit license|licence|licensed|licenced
                    mit (x11 |expat |open source )?LICENSEd?
mit             mit license|licence|licencia
                    (LICENSE|licencia) mit
mit             mit lizenz                  unter der mit lizenz
mit             expat|x11                   (expat|x11) LICENSE
mit-0           mit attribution             mit no attribution( LICENSE)?
mpl-1           mozilla|mpl                 (mozilla public LICENSE|mpl) VERSION1 [01]
mpl-2           mozilla|mpl                 (mozilla public LICENSE|mpl) VERSION2( 0)?
ms-pl           microsoft public            microsoft public LICENSE
ms-rl           microsoft reciprocal        microsoft reciprocal LICENSE
mulan           mulan                       mulan (permissive software LICENSE|psl)
ncsa            ncsa                        (illinois )?ncsa open source LICENSE
odbl            open database               (open data commons )?open database LICENSE
odc-by          data commons attribution    open data commons attribution LICENSE
ofl             open font                   (sil )?open font LICENSE
ogl             open government             open government LICENSE
openrail        openrail|rail               open ?rail( m)? LICENSE
openssl         openssl                     openssl LICENSE
opl             open publication            open publication LICENSE
osl             open software               open software LICENSE VERSION[123] [01]
pddl            dedication domain           public domain dedication and LICENSE
php             php                         php LICENSE VERSION3
polyform        polyform                    polyform (\w+ ){1,2}LICENSE
postgresql      postgresql                  postgresql LICENSE
public-domain   public domain
                    (released|placed|dedicated) (in|into|to) the public domain
public-domain   public domain mark          public domain mark
python          python foundation           python software foundation LICENSE
qpl             q public                    q public LICENSE
ruby            ruby                        under the ruby LICENSE
sleepycat       sleepycat                   sleepycat (public )?LICENSE
sspl            server side public          server side public LICENSE
unicode         unicode                     unicode (inc )?LICENSE (agreement|v3)
unlicense       unlicense                   the unlicense
upl             universal permissive        universal permissive LICENSE
vim             vim                         under the vim LICENSE
w3c             w3c                         w3c (software|document)( \w+){0,4} LICENSE
wtfpl           wtfpl                       wtfpl
zlib            zlib                        zlib (libpng )?LICENSE
zpl             zope public                 zope public LICENSE
"""

_FAMILY_NAMES = r"""
agpl            affero                      (gnu )?affero (general public LICENSE|gpl)
agpl            agpl                        (gnu )?agpl
all-rights-reserved  rights reserved        all rights reserved
all-rights-reserved  rechte vorbehalten     alle rechte vorbehalten
all-rights-reserved  droits réservés        tous droits réservés
all-rights-reserved  derechos reservados    todos los derechos reservados
all-rights-reserved  diritti riservati      tutti i diritti riservati
all-rights-reserved  direitos reservados    todos os direitos reservados
apache          apache                      apache (software )?LICENSEd?
bsd             bsd                         bsd (style |like )?LICENSEd?
cc-by           cc by                       cc by
cddl            cddl                        cddl
creative-commons  creative commons
                    (creative commons LICENSEd?|(LICENSE|licencia) creative commons)
epl             eclipse public              eclipse public LICENSE
eula            end user agreement          end user LICENSE agreement
gfdl            gfdl                        gfdl
gpl             general public              (gnu )?general public LICENSE
gpl             gpl                         (gnu )?gpl
gpl             publique générale           licence publique générale( gnu)?
gpl             pública general             licencia pública general( de)?( gnu)?
lgpl            lesser|library general      (gnu )?(lesser|library) general public LICENSE
lgpl            lgpl|lesser                 (gnu )?(lgpl|lesser gpl)
mpl             mozilla public              mozilla public LICENSE
non-commercial  commercial|noncommercial only
                    for (personal |personal and )?non ?commercial (use|purposes) only
odbl            odbl                        odbl
public-domain   public domain               (is|are) in the public domain
research-only   research only               for (academic )?research (use|purposes) only
"""


def _read(
    table: str, priority: int, confidence: float, prefix: str = ""
) -> list[Signature]:
    signatures = []
    for entry in re.split(r"\n(?=\S)", table.strip()):
        label, keywords, pattern = re.split(r"\s{2,}", entry)
        for macro, expansion in _PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        label = None if label == "-" else label
        signatures.append(
            Signature(label, keywords, prefix + pattern, priority, confidence)
        )
    return signatures


SIGNATURES = (
    *_read(_NEGATIONS, priority=6, confidence=0.0),
    *_read(_SPDX_TAGS, priority=5, confidence=1.0, prefix="spdx license identifier "),
    *_read(_LICENSE_URLS, priority=4, confidence=0.95),
    *_read(_LICENSE_PHRASES, priority=3, confidence=0.9),
    *_read(_FULL_NAMES, priority=2, confidence=0.85),
    *_read(_FAMILY_NAMES, priority=1, confidence=0.6),
)
