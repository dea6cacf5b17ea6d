"""Field extraction per layout on hand-written detail pages with decoys.

Every page, provider and host here is made up for the test.  The pages are
written by hand, not generated from the layout rules, so a wrong selector
shows up as a wrong field.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobfeed.operators import extract as X
from jobfeed.operators import validate as V
from jobfeed.schema import CRAWL_PAGES, SITE_PROFILES

FETCHED = dt.datetime(2026, 3, 1, 9, 30)
REQUIRED = ["date", "title", "location", "description", "contractKind"]

PROFILES = [
    ("tab", "table", "www.tab.example", REQUIRED, 30, "offset_post", False, True),
    ("ico", "icons", "www.ico.example", REQUIRED, 15, "next_link", False, True),
    ("jld", "jsonld", "www.jld.example", REQUIRED, 12, "next_link", False, True),
    ("ajx", "ajax", "www.ajx.example", REQUIRED + ["sector"], 10, "offset_post", True, True),
    ("mon", "months", "www.mon.example", REQUIRED + ["reference"], 20, "next_link", False, False),
    ("met", "meta", "www.met.example", REQUIRED, 10, "next_link", False, True),
]

TABLE_PAGE = (
    "<html><body><h2>Decoy heading</h2><div id='corps'><h2>  Soudeur \n  H/F </h2>"
    "<form><input type='hidden' name='ref' value='nope'><input type='hidden' name='id' value='T-1'></form>"
    "<table width='100%'><tr><td><span>Nom :</span></td><td>Decoy</td></tr>"
    "<tr><td class='lbl'>Date de début de mission :</td><td> 5/4/2019 </td></tr>"
    "<tr><td>Lieu de mission:</td><td>Lyon (69)</td></tr>"
    "<tr><td>Nom :</td><td>Agence &amp; Cie</td></tr>"
    "<tr><td>Type de contrat :</td><td>Mission intérim</td></tr>"
    "<tr><td>Secteur :</td><td></td></tr>"
    "<tr><td>Rémunération :</td><td>12 €/h</td></tr>"
    "<tr><td colspan='2'><p>Charger<br>ranger</p></td></tr></table></div></body></html>"
)

ICONS_PAGE = (
    "<html><body><h1>Decoy</h1><div><i class='fas fa-calendar-alt-o'></i> 01/01/2000</div>"
    "<div class='annonce-content'><h1> Maçon  H/F </h1><ul class='annonce-infos'>"
    "<li><i class='fas fa-calendar-alt'></i> 10/1/2026</li><li><i class='fas fa-tags'></i> CDD 6 mois</li>"
    "<li><i class='fas fa-map-marker-alt'></i> Brest (29)</li><li><i class='fas fa-folder-open'></i> BTP</li>"
    "<li><i class='fas fa-euro-sign'></i> 2000 €</li><li><i class='far fa-clock'></i> Temps partiel</li></ul>"
    "<p class='annonce-reference'>Référence : WJ-42</p></div>"
    "<div class='annonce-information'><h2>Ico Intérim</h2></div>"
    "<section><div class='titre'><h2>A propos du poste</h2></div><div class='texte'><p>Poser<br>des murs</p></div>"
    "<div>Decoy</div></section></body></html>"
)

JSONLD_PAGE = (
    "<html><head><script type='application/ld+json'>{\"@type\": \"JobPosting\", \"datePosted\" : "
    "\"2026-01-22T07:00:00\", \"hiringOrganization\": {\"name\": \"Outer\"}, \"jobLocation\": {\"address\": "
    "{\"addressLocality\": \"Quimper (29)\"}}, \"name\": \"Jld \\\"SAS\\\"\"}</script>"
    "<script type='application/ld+json'>{\"name\": \"Second script\"}</script></head>"
    "<body><div class='title'><h1> Serveur </h1></div><div class='matching-criteria'><ul>"
    "<li><span><span>Stage</span></span></li><li><span><span>CDI-Partiel</span></span></li></ul></div>"
    "<div><span>Secteur :<span>Restauration</span></span></div><p><strong>Référence :</strong> R-7</p>"
    "<section class='company-description'>Jld recrute.</section><section class='other'>Decoy</section>"
    "<section class='job-description'><p>Servir</p></section></body></html>"
)

AJAX_PAGE = (
    "<html><body><div class='m-job-order'><span class='m-job-order-fields-header'> \tCariste\t </span><ul>"
    "<li><label>Date de publication</label> publiée le 10/01/69</li>"
    "<li><label>Type:</label> Dès janvier, CDD</li><li><label>Où:</label> Brest</li>"
    "<li><label>Catégorie:</label> BTP</li><li><label>Numéro  du poste</label> A-1</li>"
    "<li><label>Taux d'occupation</label> Temps partiel</li><li><b>Salaire</b> : 11 €</li></ul>"
    "<div class='m-job-order-description'><p>Un</p><p>Deux</p></div></div></body></html>"
)

MONTHS_PAGE = (
    "<html><body><article><h1 class='intro_article'>\n  Soudeur \n H/F </h1>"
    "<p class='soustitre'>Offre publiée le 28 février 2026 par X</p>"
    "<div class='informations'><span>Secteur</span><span>Decoy</span><span>Santé</span></div>"
    "<div class='informations'><span>Employeur</span><span>Mon SAS</span></div>"
    "<div class='informations'><span>Contrat</span><span>Mission intérim</span></div>"
    "<p class='address'>Mélizan</p><p class='address'> France </p>"
    "<div class='descriptif'><p>Souder</p></div></article></body></html>"
)

MONTHS_UNDATED_PAGE = MONTHS_PAGE.replace("Offre publiée le 28 février 2026 par X", "Offre publiée hier")

META_PAGE = (
    "<html><head><meta name='application-name' content='Met &amp; Co'></head><body><h1>Nos offres</h1>"
    "<div class='principal-offer'><h1> Aide-soignant </h1><p><span>Date de publication :</span> 19/01/2026</p>"
    "<ul><li class='contract-type'>Mission intérim<li><i class='fa fa-map-marker'></i> Bape"
    "<li><i class='fa fa-clock'></i> Temps partiel<li>Secteur d'activité : <span>BTP</span>"
    "<li>Salaire : 12 €<li>Référence : PE-1:2</ul></div>"
    "<div class='principal-offer-desc'><p>Aider</p></div></body></html>"
)


def _page(page_id, provider, url, html, role="detail", status=200):
    return (page_id, f"k{page_id}", provider, 2, role, url, status, None, FETCHED, html)


PAGES = [
    _page(1, "tab", "https://www.tab.example/index.php?view=offre&id=T-1", TABLE_PAGE),
    _page(2, "ico", "https://www.ico.example/offre-emploi/macon-WJ-42/", ICONS_PAGE),
    _page(3, "jld", "https://www.jld.example/offres/serveur-R-7", JSONLD_PAGE),
    _page(4, "ajx", "https://www.ajx.example/jobOrderDetail.xhtml?id=A-1", AJAX_PAGE),
    _page(5, "mon", "https://www.mon.example/offre.php?ref=M-9", MONTHS_PAGE),
    _page(6, "met", "https://www.met.example/offres/aide-PE-1.html", META_PAGE),
    _page(7, "mon", "https://www.mon.example/offre.php?ref=M-10", MONTHS_UNDATED_PAGE),
    _page(8, "tab", "https://www.tab.example/index.php?view=offre&id=T-1", TABLE_PAGE),  # refetch: own row
    # Pages that give no offer: dead redirect, error status, no body, unknown provider,
    # a listing page, and a provider spelled in another case.
    _page(20, "tab", "https://www.tab.example/offre-non-trouvee", TABLE_PAGE),
    _page(21, "ico", "https://www.ico.example/offre-emploi/x/", ICONS_PAGE, status=404),
    _page(22, "met", "https://www.met.example/offres/x.html", None),
    _page(23, "ghost", "https://ghost.example/o/1", META_PAGE),
    _page(24, "tab", "https://www.tab.example/emplois/", TABLE_PAGE, role="listing"),
    _page(25, "TAB", "https://www.tab.example/index.php?id=T-2", TABLE_PAGE),
]


def day(y, m, d):
    return dt.datetime(y, m, d)


EXPECTED = {
    1: dict(title="Soudeur H/F", date_raw="5/4/2019", date=day(2019, 4, 5), location="Lyon (69)",
            company="Agence & Cie", contractKind="Interim", sector="", remuneration="12 €/h", reference="T-1",
            jobKind="Temps plein",
            description="Nom :Decoy\nDate de début de mission : 5/4/2019 \nLieu de mission:Lyon (69)\n"
                        "Nom :Agence &amp; Cie\nType de contrat :Mission intérim\nSecteur :\n"
                        "Rémunération :12 €/h\n\nCharger\nranger"),
    2: dict(title="Maçon  H/F", date_raw="10/1/2026", date=day(2026, 1, 10), location="Brest (29)", company="Ico Intérim",
            contractKind="CDD", sector="BTP", remuneration="2000 €", reference="WJ-42", jobKind="Temps partiel",
            description="Poser\ndes murs"),
    3: dict(title="Serveur", date_raw="2026-01-22T07:00:00", date=day(2026, 1, 22), location="Quimper",
            company='Jld "SAS"', contractKind="Stage", sector="Restauration", remuneration="", reference="R-7",
            jobKind="Temps plein", description="Jld recrute.\n\nServir"),
    4: dict(title="Cariste", date_raw="10/01/69", date=day(1969, 1, 10), location="Brest", company="ajx",
            contractKind="vie", sector="BTP", remuneration="11 €", reference="A-1", jobKind="Temps partiel",
            description="Un\n\nDeux"),
    5: dict(title="Soudeur H/F", date_raw="28 février 2026 par X", date=day(2026, 2, 28), location="Mélizan, France",
            company="Mon SAS", contractKind="Mission intérim", sector="Santé", remuneration="", reference="M-9",
            jobKind="Temps plein", description="Souder"),
    6: dict(title="Aide-soignant", date_raw="19/01/2026", date=day(2026, 1, 19), location="Bape", company="Met & Co",
            contractKind="Interim", sector="BTP", remuneration="12 €", reference="PE-1:2", jobKind="Temps plein",
            description="Aider"),
    7: dict(date_raw="Offre publiée hier", date=FETCHED, reference="M-10"),
}
EXPECTED[8] = EXPECTED[1]


@pytest.fixture(scope="module")
def tables(spark):
    pages = spark.createDataFrame(PAGES, CRAWL_PAGES)
    profiles = spark.createDataFrame(PROFILES, SITE_PROFILES)
    return pages, profiles


@pytest.fixture(scope="module")
def offers(tables):
    pages, profiles = tables
    return {r["page_id"]: r.asDict() for r in X.extract_offers(pages, profiles).collect()}


def test_one_row_per_live_detail_page_of_a_known_provider(offers):
    assert sorted(offers) == [1, 2, 3, 4, 5, 6, 7, 8]


@pytest.mark.parametrize("page_id", sorted(EXPECTED))
def test_fields_by_layout(offers, page_id):
    row = offers[page_id]
    for field, want in EXPECTED[page_id].items():
        assert row[field] == want, field


def test_record_constants_and_keys(offers):
    for pid, row in offers.items():
        provider = row["provider"]
        assert row["uid"] == f"{provider}-{row['reference']}"
        assert row["domain"] == f"https://www.{provider}.example/"
        assert (row["companyId"], row["offerId"], row["status"]) == ("", "", "new")
        assert row["skills"] == ["skill"]
        assert row["descriptionPlus"] is None and row["chunk"] is None
        assert row["created_at"] is None and row["updated_at"] is None


def test_all_layouts_equal_the_union_of_each_layout(tables):
    pages, profiles = tables
    together = X.extract_offers(pages, profiles)
    apart = None
    for layout in X.LAYOUTS:
        one = X.extract_offers(pages, profiles, [layout])
        apart = one if apart is None else apart.unionByName(one)
    assert together.exceptAll(apart).count() == 0
    assert apart.exceptAll(together).count() == 0


def test_validation_splits_every_offer_once(tables):
    pages, profiles = tables
    raw = X.extract_offers(pages, profiles)
    checked = V.validate_offers(raw, profiles)
    rows = {r["page_id"]: r for r in checked.collect()}
    assert sorted(rows) == sorted(r["page_id"] for r in raw.select("page_id").collect())
    assert rows[4]["reject_code"] is None  # all fields present, 1969 date
    assert rows[5]["contractKind"] == "Interim"  # validation normalises every contract
    assert (rows[7]["reject_code"], rows[1]["reject_code"]) == (None, None)
    assert V.accepted(checked).count() + V.rejected(checked).count() == raw.count()


VALID = dict(page_id=1, date=day(2026, 1, 2), date_raw="02/01/2026", title="T", location="L", contractKind="CDD",
             company="C", companyId="", description="D", remuneration="", url="u", reference="r", offerId="",
             status="new", provider="tab", domain="d", uid="tab-r", sector="", jobKind="Temps plein",
             skills=["skill"], descriptionPlus=None, chunk=None, created_at=None, updated_at=None)

VALIDATION_CASES = [
    (dict(contractKind=None), (None, None), "CDI"),
    (dict(title=" "), (None, None), "CDD"),
    (dict(title="", company=None), ("missing_fields", "title"), "CDD"),
    (dict(date=None, date_raw=""), ("missing_fields", "date"), "CDD"),
    (dict(date=None, date_raw=None, location=None), ("missing_fields", "date,location"), "CDD"),
    (dict(date=None, date_raw="demain", jobKind="Nuit"), ("bad_date", "demain"), "CDD"),
    (dict(jobKind="Nuit"), ("bad_job_kind", "Nuit"), "CDD"),
    (dict(jobKind=None), ("bad_job_kind", None), "CDD"),
    (dict(provider="ghost", location=""), ("missing_fields", "location"), "CDD"),
]


def test_validation_rule_order(spark, tables):
    _, profiles = tables
    from jobfeed.schema import RAW_OFFER_COLUMNS
    rows = []
    for i, (change, _, _) in enumerate(VALIDATION_CASES):
        row = dict(VALID, **change, page_id=i)
        rows.append(tuple(row[c] for c in RAW_OFFER_COLUMNS))
    schema = X.extract_offers(*tables).schema
    df = spark.createDataFrame(rows, schema)
    got = {r["page_id"]: r for r in V.validate_offers(df, profiles).collect()}
    for i, (_, want, contract) in enumerate(VALIDATION_CASES):
        assert (got[i]["reject_code"], got[i]["reject_detail"]) == want, VALIDATION_CASES[i]
        assert got[i]["contractKind"] == contract


def test_required_lists_follow_the_profile(spark, tables):
    pages, profiles = tables
    missing = {r["page_id"]: r["missing"] for r in
               V.check_required(X.extract_offers(pages, profiles), profiles).collect()}
    assert missing[4] == []
    assert missing[1] == []  # sector is empty but the table profile does not require it
    assert all(m == [] for m in missing.values())
    empty_sector = X.extract_offers(pages, profiles).withColumn("sector", F.lit(""))
    ajax = {r["page_id"]: r["missing"] for r in V.check_required(empty_sector, profiles).collect()}
    assert ajax[4] == ["sector"] and ajax[1] == []
