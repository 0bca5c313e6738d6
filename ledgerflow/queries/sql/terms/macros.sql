CREATE MACRO stripped(x) AS regexp_replace(x, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g');
CREATE MACRO is_blank(x) AS coalesce(x, '') = '';
CREATE MACRO is_whole(x) AS regexp_full_match(stripped(x), '[+-]?[0-9]+');
CREATE MACRO is_number(x) AS regexp_full_match(stripped(x), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?');
CREATE MACRO as_integer(x) AS
  CASE WHEN is_blank(x) THEN 0 WHEN is_whole(x) THEN TRY_CAST(stripped(x) AS INTEGER) END;
CREATE MACRO as_money(x) AS
  TRY_CAST(CASE WHEN is_blank(x) THEN 0
                WHEN is_number(x) THEN round(TRY_CAST(stripped(x) AS DECIMAL(38, 25)), 2) END AS DECIMAL(8, 2));
CREATE MACRO as_time(x) AS
  CASE WHEN left(x, 4) <> '0000' AND regexp_full_match(
         x, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
       THEN TRY_CAST(regexp_replace(x, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END;
CREATE MACRO as_party(x) AS CASE WHEN length(rtrim(coalesce(x, ''), ' ')) <= 18 THEN coalesce(x, '')[:18] END;
CREATE MACRO as_state(x) AS CASE WHEN length(rtrim(coalesce(x, ''), ' ')) <= 2 THEN coalesce(x, '')[:2] END;
CREATE MACRO as_label(x) AS CASE WHEN length(rtrim(coalesce(x, ''), ' ')) <= 127 THEN coalesce(x, '')[:127] END;
CREATE MACRO typed_claim() AS
  struct_pack(numano := as_integer(numano), datemissao := as_time(datemissao), sgpartido := as_party(sgpartido),
              sguf := as_state(sguf), txtdescricao := as_label(txtdescricao), vlrliquido := as_money(vlrliquido),
              vlrrestituicao := as_money(vlrrestituicao),
              nucarteiraparlamentar := as_integer(nucarteiraparlamentar), txttrecho := as_label(txttrecho));
CREATE MACRO faults() AS
  concat_ws(',',
    if(as_time(datemissao) IS NULL AND datemissao <> '', 'datemissao', NULL),
    if(as_integer(nucarteiraparlamentar) IS NULL, 'nucarteiraparlamentar', NULL),
    if(as_integer(numano) IS NULL, 'numano', NULL),
    if(as_party(sgpartido) IS NULL, 'sgpartido', NULL),
    if(as_state(sguf) IS NULL, 'sguf', NULL),
    if(as_label(txtdescricao) IS NULL, 'txtdescricao', NULL),
    if(as_label(txttrecho) IS NULL, 'txttrecho', NULL),
    if(as_money(vlrliquido) IS NULL, 'vlrliquido', NULL),
    if(as_money(vlrrestituicao) IS NULL, 'vlrrestituicao', NULL));
CREATE MACRO tax_digits() AS nullif(regexp_replace(txtcnpjcpf, '[^0-9]', '', 'g'), '');
CREATE MACRO booked_month() AS
  CASE WHEN as_integer(numano) BETWEEN 1900 AND 2099 AND as_integer(nummes) BETWEEN 1 AND 12
       THEN make_date(as_integer(numano), as_integer(nummes), 1) END;
CREATE MACRO has_document() AS coalesce(idedocumento, '') NOT IN ('', '0');
CREATE MACRO plain_name() AS regexp_replace(upper(strip_accents(txtfornecedor)), '[^A-Z0-9]', '', 'g');
CREATE MACRO total(x) AS CAST(coalesce(sum(x), 0) AS DECIMAL(18, 2));
CREATE MACRO json_type_of(x) AS CASE WHEN json_valid(x) THEN json_type(x) END;
CREATE MACRO whole_again(x) AS if(regexp_full_match(x, '\d+\.0+'), split_part(x, '.', 1), x);
CREATE MACRO number_again(x) AS
  CASE WHEN regexp_full_match(x, '(R\$ ?)?-?\d+(\.\d{3})?,\d\d?') THEN replace(replace(ltrim(x, 'R$ '), '.', ''), ',', '.')
       WHEN regexp_full_match(x, 'R\$ ?-?\d+(\.\d\d?)?') THEN ltrim(x, 'R$ ') ELSE x END;
CREATE MACRO strict_refusal() AS
  CASE WHEN row_bytes > 1024 THEN 'too_large'
       WHEN as_party(sgpartido) IS NULL OR as_state(sguf) IS NULL
            OR as_label(txtdescricao) IS NULL OR as_label(txttrecho) IS NULL THEN 'too_long' END;
