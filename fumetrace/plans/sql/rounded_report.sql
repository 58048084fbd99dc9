WITH printed AS (
    SELECT *, list_transform([result, loq_per_sample, tlv_ratio], lambda x:
        {'x': x, 'text': CASE WHEN isfinite(x) THEN printf('%.11e', abs(x)) END}) AS numbers
    FROM exposure_report
), cut AS (
    SELECT *, list_transform(numbers, lambda n: {
        'x': n.x,
        'digits': (n.text[1] || n.text[3])::INT + (n.text[4] >= '5')::INT,
        'power': split_part(n.text, 'e', 2)::INT}) AS leads
    FROM printed
), carried AS (
    SELECT *, list_transform(leads, lambda n:
        {'x': n.x, 'digits': left(n.digits::VARCHAR, 2), 'power': n.power + n.digits // 100}) AS figures
    FROM cut
), written AS (
    SELECT *, list_transform(figures, lambda n: CASE WHEN n.x < 0 THEN '-' ELSE '' END || CASE
        WHEN n.x = 0 THEN '0'
        WHEN n.power > 0 THEN n.digits || repeat('0', n.power - 1) || CASE WHEN n.x < 0 THEN '.0' ELSE '' END
        WHEN n.power = 0 THEN n.digits[1] || '.' || n.digits[2]
        ELSE '0.' || repeat('0', -n.power - 1) || rtrim(n.digits, '0') END) AS texts
    FROM carried
)
SELECT run_id, line_no, analyte, is_compound, test_name, sample_number, not_detected, units,
    texts[1] AS result_text, texts[2] AS loq_text, texts[3] AS tlv_ratio_text
FROM written
