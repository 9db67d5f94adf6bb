import sys

from haulsight.cli import main

sys.exit(main())
