"""Signature rules for license scans.

One rule a line: label, priority, keyword and pattern.  A rule is tried only on
texts that contain its keyword.  Patterns are matched against the text's words in
lower case, joined by single spaces, so they need no care for case, punctuation or
line breaks.  Of two overlapping detections the one with the higher priority stands:
90 for explicit identifiers, 70 for a license with its version, 50 for a license name,
30 for a phrase of its text and 10 for hints that some license is meant.
"""

BASE_RULES = """
gpl     60 gnu      gnu general public license
apache  60 apache   apache license
cc-by   60 cc by    cc by
mit     60 mit      mit license
"""

METHOD_RULES = r"""
gpl-2.0        90 spdx     spdx license identifier gpl 2 0( only| or later)?
gpl-3.0        90 spdx     spdx license identifier gpl 3 0( only| or later)?
lgpl-2.1       90 spdx     spdx license identifier lgpl 2 1( only| or later)?
lgpl-3.0       90 spdx     spdx license identifier lgpl 3 0( only| or later)?
agpl-3.0       90 spdx     spdx license identifier agpl 3 0( only| or later)?
apache-2.0     90 spdx     spdx license identifier apache 2 0
mit            90 spdx     spdx license identifier mit
isc            90 spdx     spdx license identifier isc
bsd-2-clause   90 spdx     spdx license identifier bsd 2 clause
bsd-3-clause   90 spdx     spdx license identifier bsd 3 clause
mpl-2.0        90 spdx     spdx license identifier mpl 2 0
epl-2.0        90 spdx     spdx license identifier epl 2 0
cc0-1.0        90 spdx     spdx license identifier cc0 1 0
unlicense      90 spdx     spdx license identifier unlicense
zlib           90 spdx     spdx license identifier zlib
bsl-1.0        90 spdx     spdx license identifier bsl 1 0
ofl-1.1        90 spdx     spdx license identifier ofl 1 1
0bsd           90 spdx     spdx license identifier 0bsd
artistic-2.0   90 spdx     spdx license identifier artistic 2 0
cc-by-4.0      90 spdx     spdx license identifier cc by 4 0
cc-by-sa-4.0   90 spdx     spdx license identifier cc by sa 4 0
gpl-1.0        70 gnu      gnu general public license (version|v) ?1
gpl-2.0        70 gnu      gnu general public license (as published by the free software foundation (either )?)?(version|v) ?2
gpl-3.0        70 gnu      gnu general public license (as published by the free software foundation (either )?)?(version|v) ?3
gpl-2.0        70 gpl      gpl ?v2
gpl-3.0        70 gpl      gpl ?v3
gpl-2.0        70 gpl      gpl (version )?2 0
gpl-3.0        70 gpl      gpl (version )?3 0
gpl-2.0        70 gnu org  gnu org licenses (old licenses )?gpl 2 0
gpl-3.0        70 gnu org  gnu org licenses gpl 3 0
gpl            50 gnu gpl  gnu gpl
gpl            30 free software foundation  under the terms of the gnu general public license
gpl            30 copyleft this general public license applies to most of the free software foundation s software
gpl-3.0        30 affero   use with the gnu affero general public license
lgpl-2.0       70 library general  gnu library general public license (version|v) ?2
lgpl-2.1       70 lesser   gnu lesser general public license (as published by the free software foundation (either )?)?(version|v) ?2 1
lgpl-3.0       70 lesser   gnu lesser general public license (as published by the free software foundation (either )?)?(version|v) ?3
lgpl-2.1       70 lgpl     lgpl ?(v|version )?2 1
lgpl-3.0       70 lgpl     lgpl ?(v|version )?3
lgpl           50 lesser   gnu lesser general public license
lgpl           50 library general  gnu library general public license
lgpl           50 lgpl     (gnu )?lgpl
agpl-3.0       70 affero   gnu affero general public license (as published by the free software foundation (either )?)?(version|v) ?3
agpl-3.0       70 agpl     agpl ?(v|version )?3
agpl           50 affero   (gnu )?affero general public license
agpl           50 agpl     (gnu )?agpl
gfdl-1.2       70 free documentation  gnu free documentation license version 1 2
gfdl-1.3       70 free documentation  gnu free documentation license version 1 3
gfdl           50 free documentation  gnu free documentation license
gfdl           30 invariant  with no invariant sections no front cover texts and no back cover texts
apache-1.0     70 apache   apache (software )?license (version )?1 0
apache-1.1     70 apache   apache (software )?license (version )?1 1
apache-2.0     70 apache   apache (software )?license (version |v)?2( 0)?
apache-2.0     70 apache org  apache org licenses license 2 0
apache         50 apache   apache software license
apache-2.0     30 as is basis  distributed on an as is basis without warranties or conditions of any kind either express or implied see the license
apache-2.0     30 perpetual  perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
apache-1.1     30 apache software foundation  this product includes software developed by the apache software foundation
mit            50 expat    expat license
mit            50 x11      x11 license
mit            50 mit      (under|the) mit licen[cs]e
mit            50 opensource org  opensource org licenses mit
mit            50 mit      licensed under mit
mit            30 without restriction  deal in the software without restriction including without limitation the rights to use copy modify merge publish
mit            30 substantial portions  this permission notice shall be included in all copies or substantial portions of the software
mit-0          70 mit      mit no attribution
isc            50 isc      isc license
isc            30 with or without fee  permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided
0bsd           50 zero     zero clause bsd
0bsd           50 bsd      bsd zero clause
bsd-2-clause   70 bsd      (bsd (2|two) clause|(2|two) clause bsd)
bsd-3-clause   70 bsd      (bsd (3|three) clause|(3|three) clause bsd)
bsd-4-clause   70 bsd      (bsd (4|four) clause|(4|four) clause bsd)
bsd-2-clause   70 bsd      simplified bsd
bsd-2-clause   70 bsd      freebsd license
bsd-3-clause   70 bsd      (new|revised|modified) bsd
bsd-4-clause   70 bsd      (original|old) bsd license
bsd            50 bsd      bsd (style )?license
bsd            50 bsd      licensed under (the )?bsd
bsd-3-clause   30 neither the name  neither the name of .{1,80} nor the names of its contributors may be used to endorse or promote
bsd            30 source and binary forms  redistribution and use in source and binary forms with or without modification are permitted
bsd-4-clause   30 advertising materials  all advertising materials mentioning features or use of this software must display
mpl-1.0        70 mozilla  mozilla public license (version |v)?1 0
mpl-1.1        70 mozilla  mozilla public license (version |v)?1 1
mpl-2.0        70 mozilla  mozilla public license (version |v)?2( 0)?
mpl-2.0        70 mozilla org  mozilla org mpl 2 0
mpl            50 mozilla  mozilla public license
mpl            50 mpl      mpl license
mpl-2.0        30 source code form  this source code form is subject to the terms of the mozilla public license
epl-1.0        70 eclipse  eclipse public license (version |v)?1
epl-2.0        70 eclipse  eclipse public license (version |v)?2
epl            50 eclipse  eclipse public license
edl-1.0        70 eclipse  eclipse distribution license
cpl-1.0        50 common public  common public license
ipl-1.0        50 ibm      ibm public license
cddl-1.0       70 common development  common development and distribution license (version )?1 0
cddl-1.1       70 common development  common development and distribution license (version )?1 1
cddl           50 common development  common development and distribution license
cddl           50 cddl     cddl
cpal-1.0       50 common public attribution  common public attribution license
eupl-1.1       70 european union  european union public licen[cs]e (version |v)?1 1
eupl-1.2       70 european union  european union public licen[cs]e (version |v)?1 2
eupl           50 european union  european union public licen[cs]e
eupl           50 eupl     eupl
cecill-2.1     70 cecill   cecill (version |v)?2 1
cecill         50 cecill   cecill( b| c)?
osl-3.0        50 open software  open software license
afl-3.0        50 academic free  academic free license
ecl-2.0        50 educational community  educational community license
artistic-1.0   70 artistic  artistic license (version )?1
artistic-2.0   70 artistic  artistic license (version )?2
artistic       50 artistic  artistic license
artistic       30 standard version  standard version refers to such a package if it has not been modified
perl           50 perl     same terms as perl( itself)?
python-2.0     50 python   python software foundation license
python-2.0     50 psf      psf license
php-3.01       70 php      php license (version )?3 01
php            50 php      php license
ruby           50 ruby     ruby license
ruby           50 ruby     same terms as ruby
zlib           50 zlib     zlib( libpng)? license
libpng         50 libpng   libpng license
zlib           30 must not be misrepresented  the origin of this software must not be misrepresented
bsl-1.0        70 boost    boost software license (version )?1
bsl-1.0        50 boost    boost software license
bsl-1.0        50 boost org  boost org license 1 0
unlicense      50 unlicense  (the )?unlicense
unlicense      30 public domain  this is free and unencumbered software released into the public domain
wtfpl          50 wtfpl    wtfpl
wtfpl          50 what the fuck  do what the fuck you want to public license
beerware       50 beer     beer ?ware license
json           50 good not evil  shall be used for good not evil
curl           50 curl     curl license
openssl        50 openssl  openssl license
openssl        30 openssl  this product includes software developed by the openssl project
sleepycat      50 sleepycat  sleepycat license
sqlite         30 blessing  may you do good and not evil
postgresql     50 postgresql  postgresql licen[cs]e
ncsa           50 ncsa     (university of illinois )?ncsa( open source)? license
w3c            50 w3c      w3c (software )?(notice and )?license
unicode        50 unicode  unicode (terms of use|license agreement|license)
icu            50 icu      icu license
x11            50 x consortium  x consortium license
xfree86        50 xfree86  xfree86 license
vim            50 vim      vim license
tcl            50 tcl      tcl tk license
latex          50 latex project  latex project public license
lppl           50 lppl     lppl
ofl-1.1        70 open font  sil open font license (version )?1 1
ofl            50 open font  (sil )?open font license
bitstream      50 bitstream  bitstream vera (fonts )?(license|copyright)
ms-pl          50 microsoft  microsoft public license
ms-rl          50 microsoft  microsoft reciprocal license
ms-pl          50 ms pl    ms pl
apsl-2.0       50 apple    apple public source license
npl-1.1        50 netscape  netscape public license
qpl-1.0        50 q public  q public license
sissl          50 sun industry  sun industry standards source license
sun-bcl        50 binary code  sun binary code license
oracle         50 oracle   oracle technology network license
intel          50 intel    intel (simplified|open source) (software )?license
nvidia         50 nvidia   nvidia (software )?license
upl-1.0        50 universal permissive  universal permissive license
mulan-psl-2.0  50 mulan    mulan (permissive software|psl)
sspl-1.0       50 server side  server side public license
busl-1.1       50 business source  business source license
elastic-2.0    50 elastic  elastic license
commons-clause 50 commons clause  commons clause
polyform       50 polyform  polyform (noncommercial|shield|small business|strict)
prosperity     50 prosperity  prosperity public license
hippocratic    50 hippocratic  hippocratic license
openrail       50 openrail  (creativeml |bigscience )?openrail
llama          50 llama    llama [23]? ?(1 )?community license
odbl-1.0       50 open database  open (data commons open )?database license
odc-by-1.0     50 data commons  open data commons attribution license
pddl-1.0       50 public domain dedication  public domain dedication and license
cdla           50 community data  community data license agreement
ogl-uk         50 open government  open government licen[cs]e
etalab         50 licence ouverte  licence ouverte
dl-de          50 datenlizenz  datenlizenz deutschland
cc0-1.0        50 cc0      cc0
cc0-1.0        50 creative commons  creative commons zero
cc-by-nc-nd    70 cc by    cc by nc nd
cc-by-nc-sa    70 cc by    cc by nc sa
cc-by-nc       70 cc by    cc by nc
cc-by-nd       70 cc by    cc by nd
cc-by-sa       70 cc by    cc by sa
cc-by          50 creative commons  creative commons attribution
cc-by-nc       70 creative commons  creative commons attribution non ?commercial
cc-by-nc-nd    80 creative commons  creative commons attribution non ?commercial no ?deriv(ative|ative work|ativework|)s?
cc-by-nc-sa    80 creative commons  creative commons attribution non ?commercial share ?alike
cc-by-nd       70 creative commons  creative commons attribution no ?deriv(ative|ative work|ativework|)s?
cc-by-sa       70 creative commons  creative commons attribution share ?alike
cc-by          70 creativecommons  creativecommons org licenses by [1-4]
cc-by-sa       70 creativecommons  creativecommons org licenses by sa
cc-by-nc       70 creativecommons  creativecommons org licenses by nc
cc-by-nd       70 creativecommons  creativecommons org licenses by nd
cc0-1.0        70 creativecommons  creativecommons org publicdomain zero
cc             10 creative commons  creative commons
public-domain  50 public domain  (released|placed|dedicated) (in|into|to) the public domain
public-domain  10 public domain  (is|are) in the public domain
proprietary    50 all rights  all rights reserved
proprietary    50 proprietary  proprietary and confidential
proprietary    50 trade secret  (confidential and )?trade secrets? of
proprietary    50 unauthorized  unauthorized (copying|use|reproduction|distribution)( of this file)?( via any medium)? is (strictly )?prohibited
eula           50 end user  end user license agreement
eula           50 eula     eula
freeware       50 freeware  (this (program|software) is|distributed as) freeware
shareware      50 shareware  (this (program|software) is|distributed as) shareware
noncommercial  50 commercial  for non ?commercial (use|purposes) only
noncommercial  50 personal  for personal use only
evaluation     50 evaluation  for evaluation purposes only
dual           30 dual     dual ?licensed under
license        10 license  licensed under the terms
license        10 license  (see|read) the license file
license        10 licence  under (the|a) licence
license        10 permission  permission is hereby granted
warranty       10 warranty  without (any )?(express or implied )?warranty
"""
