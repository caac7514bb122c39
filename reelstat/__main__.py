import sys

from reelstat.cli import main

sys.exit(main())
