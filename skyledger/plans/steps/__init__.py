"""Individual load steps, each runnable on its own against a folder of input tables.

They expose intermediate results, which helps trace how an output value was derived.
"""
