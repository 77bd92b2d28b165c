"""``python -m adpulse``: the command-line runner."""

import sys

from adpulse.cli import main

sys.exit(main())
