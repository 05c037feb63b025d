"""Reports on the stored daily quotes.

Unless noted otherwise, functions use only rows with a finite, positive close, and a return is the percent
change from the symbol's previous valid close.
"""
