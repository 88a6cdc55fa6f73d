CREATE OR REPLACE MACRO ws_strip(s) AS
    regexp_replace(s, '^[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g');
CREATE OR REPLACE MACRO parse_ts(s) AS
    CASE WHEN regexp_full_match(ws_strip(s),
              '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
         THEN try_cast(regexp_replace(regexp_replace(ws_strip(s), '^([0-9]{4})([0-9]{2})([0-9]{2})', '\1-\2-\3'),
                                      '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP)
    END;
CREATE OR REPLACE MACRO strict_iso(s) AS
    coalesce(regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(s AS DATE) IS NOT NULL, false);
