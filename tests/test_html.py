"""Per-page reading on hand-built markup. All names, numbers and pages here are made up for the tests."""

from __future__ import annotations

import pytest

from claimlens.functions import html as h

NOTICE = "Ordem Cronológica de Pagamento não disponível nesta consulta!"


def list_page(
    *,
    debtor_value="Município de Teste",
    extra_profile="",
    headers=("", "Precatório Nº", "Venc.", "N° SEI"),
    rows=((" 1-A ", "2016", "S-1"),),
    footer='<div class="ui-datatable-footer ui-widget-header ui-corner-bottom"><span>Mostrando 1 a 15 de 1.234 precatórios</span></div>',
    paginator='<div id="resultado_paginator_top"><a class="ui-paginator-next ui-state-default">N</a></div>',
    closed=True,
    body_rows=None,
):
    ths = "".join(f"<th>{x}</th>" for x in headers)
    trs = body_rows if body_rows is not None else "".join(
        '<tr><td><div class="ui-row-toggler"></div></td>' + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows
    )
    page = (
        '<!DOCTYPE html><html><head><title>T</title><script>var x="ente devedor:";</script></head><body>'
        '<form id="frm"><input id="entePrincipal" value="Estado de Teste"/>'
        f'<input id="enteDevedor" value="{debtor_value}"/>{extra_profile}'
        '<span id="regimePagamento">Especial</span><span id="leiPequenoValor">Lei 1/2000</span>'
        '<div id="j_idt23"><div><ul><li><span></span></li></ul></div></div>'
        f'<div id="resultado">{paginator}<div><table><thead id="resultado_head"><tr>{ths}</tr></thead>'
        f'<tbody id="resultado_data">{trs}</tbody></table></div>{footer}</div></form></body>'
    )
    return page + ("</html>" if closed else "")


def checks(out):
    return {c["field"]: (c["rank"], c["value"]) for c in out["checks"]}


def test_list_page_parts():
    out = h.read_list_page(list_page(), 2)
    c = checks(out)
    assert c["principal_debtor"] == (1, "Estado de Teste")
    assert c["debtor"] == (1, "Município de Teste")
    assert c["payment_regime"] == (1, "Especial")
    assert c["footer"] == (1, "Mostrando 1 a 15 de 1.234 precatórios")
    assert out["headers_raw"] == ["", "Precatório Nº", "Venc.", "N° SEI"]
    assert out["grid_rows"][0]["cells"] == ["1-A", "2016", "S-1"]
    assert out["grid_rows"][0]["has_expander"]
    assert not out["truncated"] and out["has_grid"] and not out["has_notice"]
    assert out["is_last"] is False


def test_whitespace_value_falls_back_to_text_and_text_block():
    # A whitespace-only value hides nothing: the debtor comes from the text block.
    extra = "<div><p>Dados do ENTE DEVEDOR:</p><p> Município Fallback </p></div>"
    out = h.read_list_page(list_page(debtor_value="   ", extra_profile=extra), 1)
    assert checks(out)["debtor"] == (1, "")
    assert out["debtor_fallback"] == "Município Fallback"


def test_text_block_needs_the_next_line_non_blank():
    extra = "<div><span>ente devedor:</span><br/><span></span><br/><span>Longe</span></div>"
    out = h.read_list_page(list_page(debtor_value="", extra_profile=extra), 1)
    assert out["debtor_fallback"] == ""


def test_footer_fallbacks_and_missing_footer():
    # The table wrapper is the grid's first child div, so these are its 2nd to 5th.
    divs = "<div></div><div></div><div>quarto</div><div>Total de 7.</div>"
    out = h.read_list_page(list_page(footer=divs, paginator=""), 1)
    assert checks(out)["footer"] == (2, "Total de 7.")
    out = h.read_list_page(list_page(footer="", paginator=""), 1)
    assert checks(out)["footer"] == (None, None)
    assert out["is_last"] is True


def test_disabled_next_button_marks_last_page():
    pag = '<div id="resultado_paginator_bottom"><a class="ui-paginator-next ui-state-disabled">N</a></div>'
    assert h.read_list_page(list_page(paginator=pag), 3)["is_last"] is True


def test_empty_list_message_is_not_a_row():
    body = '<tr><td colspan="9">Nenhum registro encontrado.</td></tr><tr></tr>'
    out = h.read_list_page(list_page(body_rows=body), 1)
    assert out["grid_rows"] == [] and out["empty_message"]


def test_truncated_and_error_pages():
    assert h.read_list_page(list_page(closed=False), 1)["truncated"]
    err = "<html><body><h1>Erro 500</h1><p>Sessão expirada.</p></body></html>"
    out = h.read_list_page(err, 1)
    assert not out["truncated"] and not out["has_grid"] and not out["has_notice"]


def test_closed_list_notice():
    page = (
        '<html><body><input id="entePrincipal" value="E"/>'
        f'<div id="j_idt23"><div><ul><li><span>{NOTICE}</span></li></ul></div></div></body></html>'
    )
    out = h.read_list_page(page, 1)
    assert out["has_notice"] and checks(out)["notice"] == (1, NOTICE)


def test_entities_and_breaks_in_text():
    n = h.Document("<div>a&amp;b<br>c<p>d</p>e<script>x</script><style>y</style></div>").first_element()
    assert n.text() == "a&b\ncd\ne"


def test_subtable_container_fallback_and_rows():
    frag = (
        '<div id="resultado:7:j_idt46:display"><table><tr><th> H </th><th> </th></tr>'
        "<tr><td>k</td><td> v </td></tr><tr><td>a = b=c</td></tr><tr></tr></table></div>"
    )
    out = h.read_subtable(frag, 7)
    assert out["container_rank"] == 2 and out["sub_headers"] == ["H"]
    assert out["sub_rows"] == [["k", "v"], ["a = b=c"]]
    assert not out["truncated"]
    assert h.read_subtable(frag, 8)["container_rank"] is None
    assert h.read_subtable(frag[:-8], 7)["truncated"]


def test_detail_panel_cut_and_beneficiary_fallbacks():
    frag = (
        '<div id="frm_detalhe"><div id="frm_detalhe:j_idt93:j_idt104">Credor Principal: Fulano<br/>'
        "Origem: X<br/>=== Observação Importante ===<br/>aviso</div>"
        '<div id="frm_detalhe:lblBeneficiario2"> Beneficiários: A; B </div></div>'
    )
    out = h.read_detail(frag)
    assert out["panel_rank"] == 2 and out["detail_text"] == "Credor Principal: Fulano\nOrigem: X"
    assert out["benef_rank"] == 2 and out["beneficiaries"] == "Beneficiários: A; B"
    assert out["close_rank"] is None


def test_detail_panel_by_text_takes_the_outermost_element():
    frag = '<div id="frm_detalhe"><p>Credor Principal: Z</p></div>'
    out = h.read_detail(frag)
    assert out["panel_rank"] == 3 and out["detail_text"] == "Credor Principal: Z"
    loading = h.read_detail('<div id="frm_detalhe"><p>Carregando...</p></div>')
    assert loading["panel_rank"] is None and loading["detail_text"] == ""


def test_catalog_items():
    seg = '<div id="entidade_devedora_panel"><ul><li> Um </li><li>Dois&nbsp;</li></ul></div>'
    out = h.read_catalog(seg)
    assert out["catalog_items"] == ["Um", "Dois"] and not out["truncated"]


class _ReferenceBuilder:
    """The same tree built with the standard library's html.parser, as a brute-force reference."""

    @staticmethod
    def build(markup):
        from html.parser import HTMLParser

        class B(HTMLParser):
            def __init__(self):
                super().__init__(convert_charrefs=True)
                self.root = h.Node("#document", (), None)
                self.root.closed = True
                self.stack = [self.root]
                self.ids = {}

            def _open(self, tag, attrs, push):
                cur = self.stack[-1]
                if tag in ("li", "p", "td", "th", "tr", "option") and cur.tag == tag:
                    self.stack.pop()
                elif tag in ("td", "th") and cur.tag in ("td", "th"):
                    self.stack.pop()
                elif tag == "tr" and cur.tag in ("td", "th"):
                    self.stack.pop()
                    if self.stack[-1].tag == "tr":
                        self.stack.pop()
                parent = self.stack[-1]
                node = h.Node(tag, attrs, parent)
                parent.append(node)
                if node.id is not None and node.id not in self.ids:
                    self.ids[node.id] = node
                if push and tag not in h.VOID:
                    self.stack.append(node)
                else:
                    node.closed = True

            def handle_starttag(self, tag, attrs):
                self._open(tag, attrs, True)

            def handle_startendtag(self, tag, attrs):
                self._open(tag, attrs, False)

            def handle_endtag(self, tag):
                for i in range(len(self.stack) - 1, 0, -1):
                    if self.stack[i].tag == tag:
                        self.stack[i].closed = True
                        del self.stack[i:]
                        return

            def handle_data(self, data):
                self.stack[-1].children.append(data)

        b = B()
        b.feed(markup)
        b.close()
        return b.root, b.ids


def _captures(folder):
    import os

    import duckdb

    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "page_captures.parquet")
    return duckdb.sql(f"SELECT kind, page_no, row_pos, html FROM read_parquet('{path}')").fetchall()


def _read_all(rows):
    return [h.read_capture(k, m, p, r) for k, p, r, m in rows]





@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_tokenizer_reads_like_html_parser(folder, monkeypatch):
    rows = _captures(folder)
    fast = _read_all(rows)
    monkeypatch.setattr(h, "_build", _ReferenceBuilder.build)
    slow = _read_all(rows)
    diffs = [i for i, (a, b) in enumerate(zip(fast, slow)) if a != b]
    assert not diffs, (len(diffs), rows[diffs[0]][3][-300:], fast[diffs[0]], slow[diffs[0]])


@pytest.mark.parametrize("tag", ["b", "div", "a", "td"])
def test_broken_pages_with_very_deep_nesting_are_read(tag):
    deep = f"<{tag}>" * 100_000 + "</i>" * 50_000
    row = f"<tr><td></td><td>C-1</td><td>{deep}</td></tr>"
    page = f'<html><div id="resultado"><table><tbody id="resultado_data">{row}</tbody></table></div></html>'
    assert h.read_capture("list", page, 1, None)["grid_rows"][0]["cells"][0] == "C-1"
    assert h.read_capture("detail", f'<div id="frm_detalhe">{deep}', 1, 0)["truncated"]
