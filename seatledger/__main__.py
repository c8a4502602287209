import sys

from seatledger.cli import main

sys.exit(main())
