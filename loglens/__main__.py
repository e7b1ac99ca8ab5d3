"""``python -m loglens JOB ...`` runs the command-line jobs of ``loglens.jobs``."""

import sys

from loglens.jobs import main

sys.exit(main())
