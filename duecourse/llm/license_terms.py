"""Reference data for the licence scan: notice phrases and burden (restrictiveness) scores."""

# The normalised SPDX tag that precedes a licence expression in a file header.
SPDX_TAG = "spdx license identifier"

# Maps licence notice phrases, normalised to lower-case words, to a licence or licence family.
NOTICE_LABELS = {
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "todos los derechos reservados": "reserved",
    "tous droits réservés": "reserved",
    "apache license": "apache",
    "apache license 2 0": "apache-2.0",
    "apache license version 2 0": "apache-2.0",
    "boost software license": "bsl-1.0",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "redistribution and use in source and binary forms": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creativecommons org licenses by": "cc-by",
    "creativecommons org licenses by nc": "cc-by-nc",
    "creativecommons org licenses by nd": "cc-by-nd",
    "creativecommons org licenses by sa": "cc-by-sa",
    "creativecommons org publicdomain zero": "cc0",
    "eclipse public license": "epl",
    "general public license": "gpl",
    "general public license version 2": "gpl-2.0",
    "general public license version 3": "gpl-3.0",
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "gnu free documentation license": "gfdl",
    "isc license": "isc",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
    "released into the public domain": "public-domain",
}

# Licence families by burden score, from 0 (unrestricted) to 1 (no reuse). The tiers in between are
# attribution, weak copyleft, strong copyleft, and restrictions on use or modification.
LICENSE_FAMILIES_BY_BURDEN = {
    0.05: ("0bsd", "cc0", "public-domain", "unlicense"),
    0.2: ("apache", "bsd", "bsl-1.0", "cc-by", "isc", "mit", "zlib"),
    0.4: ("cddl", "epl", "lgpl", "mpl"),
    0.6: ("cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    0.7: ("agpl",),
    0.9: ("cc-by-nc", "cc-by-nd"),
    1.0: ("reserved",),
}

# Default burden for an unlisted licence, or for an SPDX tag whose expression cannot be parsed.
UNKNOWN_BURDEN = 0.8

# An exception (WITH) only grants extra permissions, so it scales the burden down by this factor.
EXCEPTION_BURDEN_FACTOR = 0.75
