import sys

from shiprev.cli import main

sys.exit(main())
