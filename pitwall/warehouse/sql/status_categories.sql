-- Every status under the standard and the extended keyword rules.
WITH matches AS (
    SELECT status_id, status_text, lower(status_text) AS text,
           status_text = 'Finished' OR contains(status_text, '+') OR contains(status_text, 'Lap')
               AS finished,
           regexp_matches(text,
               'engine|gearbox|transmission|clutch|hydraulics|electrical|brakes|suspension|'
               || 'overheating|mechanical|turbo|ers|battery|tyre|puncture|wheel|driveshaft|'
               || 'steering|power unit|pneumatics|oil pressure') AS mechanical,
           regexp_matches(text,
               'radiator|differential|water pressure|fuel pressure|oil leak|water leak|fuel leak|'
               || 'throttle|alternator|exhaust|heat shield fire|wheel rim|cv joint') AS ancillary,
           regexp_matches(text, 'accident|collision|spun off') AS accident,
           regexp_matches(text,
               'disqualified|excluded|not classified|did not qualify|107% rule|underweight')
               AS excluded
    FROM statuses
)
SELECT status_id, status_text,
       CASE WHEN finished THEN 'Finalizado'
            WHEN mechanical THEN 'Abandono mecanico'
            WHEN accident THEN 'Accidente'
            WHEN excluded THEN 'Descalificado'
            ELSE 'Otro' END AS category,
       CASE WHEN finished THEN 'Finalizado'
            WHEN mechanical OR ancillary THEN 'Abandono mecanico'
            WHEN accident OR contains(text, 'safety concerns') THEN 'Accidente'
            WHEN excluded OR contains(text, 'did not prequalify') THEN 'Descalificado'
            ELSE 'Otro' END AS extended_category
FROM matches
