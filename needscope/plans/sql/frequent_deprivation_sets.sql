-- Lists every subset of every profile, extending a set only by flags of a higher number.
WITH RECURSIVE profiles AS (
    SELECT [i1, i2, i3, i4, i5, i6, i7, i8, i9, i10, i11, i12, i13, i14, i15] AS flags,
           count(*) AS people, count(*) FILTER (is_poor = 1) AS poor
    FROM survey_facts
    WHERE list_count(flags) = 15
    GROUP BY ALL
), singles AS (
    SELECT flag_no, indicator_code, sum(people) / (SELECT sum(people) FROM profiles) AS support
    FROM profiles JOIN flag_names ON flags[flag_no] = 1
    GROUP BY flag_no, indicator_code
), subsets AS (
    SELECT *, NULL::VARCHAR AS flag_set, 0 AS set_size, 0::BIGINT AS last_flag, 1::DOUBLE AS chance
    FROM profiles
    UNION ALL
    SELECT flags, people, poor, concat_ws(',', flag_set, indicator_code), set_size + 1, flag_no,
           chance * support
    FROM subsets JOIN singles ON flag_no > last_flag AND flags[flag_no] = 1
), sets AS (
    SELECT flag_set, set_size, sum(people)::BIGINT AS people, sum(poor)::BIGINT AS poor,
           max(chance) AS chance, (SELECT sum(people) FROM profiles) AS everyone
    FROM subsets
    GROUP BY flag_set, set_size
)
SELECT flag_set, set_size, people, poor, people / everyone AS support, support / chance AS lift
FROM sets
WHERE set_size > 0 AND 100 * people >= everyone
