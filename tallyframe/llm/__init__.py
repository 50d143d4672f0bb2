"""Corpus preparation for language-model training: quality rules, de-duplication,
decontamination, extraction and mixing.

Functions sent to Python workers are pickled by value, so executors need no copy of this
package.
"""

import sys

from tallyframe.session import ship_to_workers

ship_to_workers(sys.modules[__name__])
