import sys

from primaledger.cli import main

sys.exit(main())
