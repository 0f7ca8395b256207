import sys

from censario.cli import main

sys.exit(main())
