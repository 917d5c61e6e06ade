"""Run a job from the command line or with spark-submit; see :mod:`cohortforge.command_line`."""

import sys

from cohortforge.command_line import main

sys.exit(main())
