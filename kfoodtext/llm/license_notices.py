"""Wordings by which texts state their licence: one-line notices, standard headers, and the titles of full licences.

The GNU headers differ in a word or two, so their wordings are short enough
that another licence or version leaves less than 0.8 of the shingles.
"""

LICENSE_NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "GPL-2.0": [
        "licensed under the GNU General Public License, version 2",
        "terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 2 of the License",
        "GNU General Public License Version 2, June 1991",
    ],
    "GPL-3.0": [
        "licensed under the GNU General Public License, version 3",
        "terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
        "GNU General Public License Version 3, 29 June",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "LGPL-2.1": [
        "terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
        "either version 2.1 of the License",
        "GNU Lesser General Public License Version 2.1, February 1999",
    ],
    "LGPL-3.0": [
        "licensed under the GNU Lesser General Public License, version 3",
        "terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ],
    "AGPL-3.0": [
        "licensed under the GNU Affero General Public License, version 3",
        "terms of the GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
        "GNU Affero General Public License Version 3, 19 November 2007",
    ],
    "MPL-2.0": [
        "subject to the terms of the Mozilla Public License, version 2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0 1. Definitions",
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution 4.0 International Public License",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Creative Commons Attribution-ShareAlike 4.0 International Public License",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial 4.0 International Public License",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0",
        "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Creative Commons Attribution-NoDerivatives 4.0 International Public License",
    ],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Public License",
    ],
}
