"""Notices by which documents state their license, by SPDX identifier.

Each entry is one wording; a license may have several.
"""

LICENSES: list[tuple[str, str]] = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms "
                         "of the GNU General Public License as published by the Free Software Foundation; either "
                         "version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                         "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                         "or (at your option) any later version."),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-2.0-or-later", "This library is free software; you can redistribute it and/or modify it under the terms "
                          "of the GNU Library General Public License as published by the Free Software Foundation; "
                          "either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms "
                          "of the GNU Library General Public License as published by the Free Software Foundation; "
                          "either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms "
                          "of the GNU Lesser General Public License as published by the Free Software Foundation; "
                          "either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This program is free software; you can redistribute it and/or modify it under the terms "
                          "of the GNU Lesser General Public License as published by the Free Software Foundation; "
                          "either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "This library is free software; you can redistribute it and/or modify it under the terms "
                          "of the GNU Lesser General Public License as published by the Free Software Foundation; "
                          "either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms "
                          "of the GNU Lesser General Public License as published by the Free Software Foundation; "
                          "either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms "
                          "of the GNU Affero General Public License as published by the Free Software Foundation, "
                          "either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
