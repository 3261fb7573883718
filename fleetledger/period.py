"""The accounting period closing time used by the predefined queries.

Jobs take their timestamp as an argument so that reruns write the same rows. The functions in
the `queries` modules take only a data directory and use this constant instead.
"""

from datetime import datetime

CLOSING_TIME = datetime(2024, 7, 1)
