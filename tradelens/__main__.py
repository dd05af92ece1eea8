"""``python -m tradelens <report> <input> <output>``; see ``tradelens.cli``."""

import sys

from tradelens.cli import main

sys.exit(main())
