import sys

from chargelens.cli import main

sys.exit(main())
