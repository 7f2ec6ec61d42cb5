-- The technical eras. A year belongs to the era with after < year <= up_to.
SELECT * FROM (VALUES
    ('Aspiracion natural 1950-66', '-infinity'::DOUBLE, 1966::DOUBLE),
    ('Era DFV 1967-76', 1966, 1976),
    ('Era turbo 1977-88', 1976, 1988),
    ('NA moderno 1989-2005', 1988, 2005),
    ('Era V8 2006-13', 2005, 2013),
    ('Era hibrida 2014+', 2013, 'infinity'::DOUBLE)
) AS bounds (era, after, up_to)
