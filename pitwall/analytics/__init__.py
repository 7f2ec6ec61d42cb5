"""Reports over the star schema and the timing tables.

Reports that output a name also group by it. Names are matched exactly, entities with the same name
are merged, and null names form their own group. Reports that output an id keep entities with the
same name separate.
"""
