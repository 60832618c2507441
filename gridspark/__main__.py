import sys

from gridspark.cli import main

sys.exit(main())
